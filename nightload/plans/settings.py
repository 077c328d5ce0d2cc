"""Update warehouse settings after setup and immediately refresh the reporting dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.functions.text import normalize_text_sql, trim_to_null
from nightload.functions.workdays import MONDAY_TO_FRIDAY
from nightload.functions.zones import resolve_time_zone
from nightload.plans.progress import require_no_unfinished_job
from nightload.plans.reporting_dates import refresh_named_periods
from nightload.plans.setup import DEFAULTS, MAX_LENGTHS, flatten_settings
from nightload.plans.tables import quarantine
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore

REQUESTS_TABLE = "settings_requests"
SYNC_STATE_COLUMNS = {"last_sync_id", "synced_at", "sync_date"}

STANDARD_WEEK = f"""transform(sequence(1S, 7S),
    day -> struct(day AS weekday, getbit({MONDAY_TO_FRIDAY}, day - 1) = 1 AS is_business))"""
# SQL for each array setting: its existing entries, and the match condition for replacing an entry.
ARRAY_MERGE_RULES = {
    "business_days": (
        f"if(size(business_days) > 0, business_days, {STANDARD_WEEK})",
        "new.weekday = old.weekday",
    ),
    "date_overrides": (
        "coalesce(date_overrides, array())",
        f"{normalize_text_sql('new.tag')} = {normalize_text_sql('old.tag')}",
    ),
}


def change_settings(warehouse: TableStore, requests: DataFrame) -> DataFrame:
    """Upsert service settings from ``requests``. This operation is idempotent.

    A request has a ``service_id`` and any other ``services`` columns except the sync state. A null
    value or blank time zone leaves the setting unchanged. The two arrays are merged:
    ``business_days`` by weekday and ``date_overrides`` by tag. An override without a date deletes
    its tag.

    A request is rejected entirely, and quarantined with the reason, if its time zone is unknown, a
    string is too long, its ``service_id`` is null, or the same service has a different request.

    Returns:
        Each requested ``service_id`` with its ``outcome``: ``added``, ``updated`` or ``refused``.
    """
    services = _read_editable_services(warehouse)
    scratch = Scratch(warehouse.spark)
    if invalid_columns := set(requests.columns) - (
        set(services.columns) - SYNC_STATE_COLUMNS
    ):
        raise ValueError(
            f"these are no settings of a service: {sorted(invalid_columns)}"
        )
    cast_columns = (
        F.col(name).cast(services.schema[name].dataType) for name in requests.columns
    )
    requests = requests.select(*cast_columns)
    if "timezone" in requests.columns:
        requests = requests.withColumn("timezone", trim_to_null("timezone"))
    validated = scratch.save(_with_rejection_reason(requests.distinct()))
    quarantine(warehouse, REQUESTS_TABLE, validated.filter("reason IS NOT NULL"))

    existing = services.withColumn("known", F.lit(True))
    outcome_sql = (
        "if(reason IS NULL, if(known, 'updated', 'added'), 'refused') AS outcome"
    )
    outcomes = validated.join(existing, "service_id", "left").selectExpr(
        "service_id", outcome_sql
    )
    outcomes = scratch.save(outcomes.distinct())
    accepted = validated.filter("reason IS NULL").select(
        "service_id", F.struct("*").alias("request")
    )
    merged = existing.join(accepted, "service_id", "full").select(
        *(
            _merge_column(name, name in requests.columns).alias(name)
            for name in services.columns
        )
    )
    _publish_services(warehouse, scratch.save(merged))
    return outcomes


def set_zone(warehouse: TableStore, service_ids: DataFrame, time_zone: str) -> None:
    """Set the time zone of the given services and their stores, inserting any missing services."""
    services = _read_editable_services(warehouse)
    if (
        warehouse.spark.range(1).select(resolve_time_zone(F.lit(time_zone))).first()[0]
        is None
    ):
        raise ValueError(f"{time_zone!r} is no IANA name or offset")
    updates = (
        service_ids.select("service_id", F.lit(time_zone).alias("zone"))
        .dropna()
        .distinct()
    )

    def apply_time_zone(df: DataFrame, join_type: str) -> DataFrame:
        joined = df.join(updates, "service_id", join_type)
        return joined.withColumn("timezone", F.coalesce("zone", "timezone")).select(
            *df.columns
        )

    with Scratch(warehouse.spark) as scratch:
        # Materialize both first, since the IDs may come from the tables being overwritten.
        services = scratch.save(apply_time_zone(services, "full"))
        warehouse.replace(
            "stores", scratch.save(apply_time_zone(warehouse.read("stores"), "left"))
        )
        _publish_services(warehouse, services)


def _read_editable_services(warehouse: TableStore) -> DataFrame:
    require_no_unfinished_job(warehouse)
    return warehouse.read("services")


def _with_rejection_reason(requests: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid requests."""
    reason = F.when(F.isnull("service_id"), "no service").when(
        F.expr("count > 1"), "contradicted"
    )
    for name, max_length in MAX_LENGTHS["services"].items():
        if name in requests.columns:
            reason = reason.when(
                F.length(F.rtrim(name)) > max_length, f"{name} too long"
            )
    if "timezone" in requests.columns:
        is_unknown_zone = (
            F.isnotnull("timezone") & resolve_time_zone(F.col("timezone")).isNull()
        )
        reason = reason.when(is_unknown_zone, "unknown time zone")
    with_counts = requests.join(
        requests.groupBy("service_id").count(), "service_id", "left"
    )
    return with_counts.select(*requests.columns, reason.alias("reason"))


def _merge_column(name: str, is_requested: bool) -> Column:
    """Return a column's value after merging the row's ``request``, which may be null."""
    if is_requested and name in ARRAY_MERGE_RULES:
        entries, match_condition = ARRAY_MERGE_RULES[name]
        retained = f"filter({entries}, old -> exists(request.{name}, new -> {match_condition}) IS NOT TRUE)"
        added = f"request.{name}"
        if name == "date_overrides":
            added = f"filter({added}, new -> new.custom_date IS NOT NULL)"
        return F.expr(f"if(size(request.{name}) > 0, {retained} || {added}, {name})")
    requested_values = [F.col("request")[name]] if is_requested else []
    default = F.expr(f"if(known, NULL, {DEFAULTS.get(name, 'NULL')})")
    return F.coalesce(*requested_values, F.col(name), default)


def _publish_services(warehouse: TableStore, services: DataFrame) -> None:
    """Write ``services`` and its derived tables if any service has changed.

    ``services`` is written last so that a retry after a failure still detects the change.
    """
    if not services.exceptAll(warehouse.read("services")).isEmpty():
        warehouse.replace_all(flatten_settings(services))
        refresh_named_periods(warehouse, services)
        warehouse.replace("services", services)
