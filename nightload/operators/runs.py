"""Run bookkeeping: derive run dates, validate calls, parse policies and advance state."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.functions.policies import (
    LOOKBACK_DAYS,
    arrival_status,
    refresh_mode,
    window_days,
)
from nightload.functions.text import trim_to_null, normalize_identifier
from nightload.functions.zones import DEFAULT_ZONE, resolve_time_zone, local_time
from nightload.operators.merges import union_by_name

# The composite key that identifies the run a call refers to.
CALL_KEYS = ["service_id", "sync_id"]

# Call outcomes, as written to the audit log.
OK = "ok"
MISMATCH = "execution parameters do not match"
NO_LOCAL_DATE = "no local date"
ALREADY_APPLIED = "already applied"

IS_ACCEPTED = f"outcome = '{OK}'"
IS_NOT_APPLIED = "coalesce(sync_id > last_sync_id, true)"


def with_zone(rows: DataFrame, services: DataFrame, stores: DataFrame) -> DataFrame:
    """Add each row's ``zone_name``, ``zone_source``, resolved ``zone`` and ``last_sync_id``.

    The store's time zone takes precedence, then the service's, then the default for a known
    service. An unknown name is reported but left unresolved: guessing could purge the wrong day.
    """
    zone_name = trim_to_null("timezone")
    service_zone_name = F.coalesce(zone_name, F.lit(DEFAULT_ZONE))
    store_zones = stores.filter(zone_name.isNotNull()).select(
        "service_id",
        zone_name.alias("_store_name"),
        resolve_time_zone(zone_name).alias("_store_zone"),
    )
    service_zones = services.select(
        "service_id",
        "last_sync_id",
        service_zone_name.alias("_own_name"),
        resolve_time_zone(service_zone_name).alias("_own_zone"),
        F.when(zone_name.isNull(), "default").otherwise("service").alias("_own_source"),
    )
    joined = rows.join(store_zones, "service_id", "left").join(
        service_zones, "service_id", "left"
    )
    return joined.selectExpr(
        *rows.columns,
        "coalesce(_store_name, _own_name) AS zone_name",
        "if(_store_name IS NULL, _own_source, 'store') AS zone_source",
        "if(_store_name IS NULL, _own_zone, _store_zone) AS zone",
        "last_sync_id",
    )


def with_run_date(runs: DataFrame, services: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``local_time`` and ``run_date`` to runs, along with the columns of ``with_zone``."""
    local_ts = local_time("synced_at_utc", F.col("zone"))
    runs_with_zone = with_zone(runs, services, stores)
    return runs_with_zone.withColumns(
        {"local_time": local_ts, "run_date": F.to_date(local_ts)}
    )


def get_pending_runs(dated_runs: DataFrame) -> DataFrame:
    """Return the runs that have a date and are newer than their service's last applied run."""
    return dated_runs.filter(f"run_date IS NOT NULL AND {IS_NOT_APPLIED}")


def get_next_runs(runs: DataFrame) -> DataFrame:
    """Return each service's run with the lowest id, and its ``run_date``."""
    return runs.groupBy("service_id").agg(
        F.expr("min(sync_id) AS sync_id"),
        F.expr("min_by(run_date, sync_id) AS run_date"),
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each service's dated run with the highest id, even if another has a later time."""
    return (
        runs.filter("run_date IS NOT NULL")
        .groupBy("service_id")
        .agg(
            F.expr("max(sync_id) AS sync_id"),
            F.expr("max_by(local_time, sync_id) AS local_time"),
            F.expr("max_by(run_date, sync_id) AS run_date"),
        )
    )


def count_landed_rows(batches: Collection[DataFrame]) -> DataFrame:
    """Count the landed rows per service and run across all tables, omitting runs with none."""
    call_keys = union_by_name(batch.select(*CALL_KEYS) for batch in batches)
    return call_keys.groupBy(*CALL_KEYS).agg(F.expr("count(*) AS landed_rows"))


def validate_calls(calls: DataFrame, dated_runs: DataFrame) -> DataFrame:
    """Add each call's ``outcome``, with its run's UTC and local timestamps and ``run_date``."""
    outcomes = dated_runs.selectExpr(
        *CALL_KEYS,
        "synced_at_utc",
        "local_time",
        "run_date",
        f"""CASE WHEN run_date IS NULL THEN '{NO_LOCAL_DATE}'
                 WHEN {IS_NOT_APPLIED} THEN '{OK}'
                 ELSE '{ALREADY_APPLIED}' END AS outcome""",
    )
    return calls.join(outcomes, CALL_KEYS, "left").fillna({"outcome": MISMATCH})


def with_policy(listings: DataFrame) -> DataFrame:
    """Add the refresh ``mode`` parsed from the two comment columns, and ``days`` for a window."""
    with_mode = listings.withColumn("mode", refresh_mode("comment1", "comment2"))
    return with_mode.withColumn(
        "days", F.when(F.expr("mode = 'window'"), window_days("comment1"))
    )


def classify_listings(run_tables: DataFrame) -> DataFrame:
    """Return each listing's policy. Only a run's first listing of a table is ``effective``."""
    listings = run_tables.withColumn("table_name", normalize_identifier("table_name"))
    first_listings = (
        listings.dropna(subset=["sync_id", "table_name"])
        .groupBy("sync_id", "table_name")
        .agg(F.expr("min(row_id) AS row_id"))
        .selectExpr("row_id", "sync_id", "true AS effective")
    )
    return (
        with_policy(listings)
        .select("row_id", "sync_id", "table_name", "mode", "days")
        .join(first_listings, ["row_id", "sync_id"], "left")
        .fillna({"effective": False})
    )


def get_run_policies(runs: DataFrame, run_tables: DataFrame) -> DataFrame:
    """Return the call keys, ``run_date``, ``mode`` and ``days`` for each run and listed table."""
    first_listings = (
        run_tables.join(runs.select(*CALL_KEYS, "run_date"), "sync_id")
        .groupBy(
            *CALL_KEYS,
            "run_date",
            normalize_identifier("table_name").alias("table_name"),
        )
        .agg(F.expr("min_by(struct(comment1, comment2), row_id) AS comments"))
        .select(*CALL_KEYS, "run_date", "table_name", "comments.*")
    )
    return with_policy(first_listings).drop("comment1", "comment2")


def filter_listings(run_tables: DataFrame, table_names: Collection[str]) -> DataFrame:
    """Return the listings for ``table_names``, with names normalized to match the warehouse."""
    listings = run_tables.withColumn("table_name", normalize_identifier("table_name"))
    return listings.filter(
        F.col("table_name").isin([name.lower() for name in table_names])
    )


def advance_state(services: DataFrame, runs: DataFrame) -> DataFrame:
    """Update each service's row with its latest run. State never regresses, and no row is added."""
    is_newer = (
        "_run.sync_id IS NOT NULL AND coalesce(_run.sync_id > last_sync_id, true)"
    )
    column_map = {
        "last_sync_id": "sync_id",
        "synced_at": "local_time",
        "sync_date": "run_date",
    }
    latest_runs = get_latest_runs(runs).select(
        "service_id", F.struct(*column_map.values()).alias("_run")
    )
    return services.join(latest_runs, "service_id", "left").selectExpr(
        *(
            (
                f"if({is_newer}, _run.{column_map[column]}, {column}) AS {column}"
                if column in column_map
                else f"`{column}`"
            )
            for column in services.columns
        )
    )


def label_arrivals(
    batch: DataFrame,
    dated_runs: DataFrame,
    date_columns: list[str],
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Add each landed row's ``run_date`` and its ``arrival`` status relative to its run's window.

    The cutoff depends only on the row's own run, never on other rows, so ``batch`` may be a
    streaming DataFrame.
    """
    joined = batch.join(dated_runs.select(*CALL_KEYS, "run_date"), CALL_KEYS, "left")
    return joined.withColumn(
        "arrival", arrival_status(date_columns, F.col("run_date"), lookback_days)
    )
