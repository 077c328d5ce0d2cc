"""Submit batches to a sync's landing area: one per run and table, each with a receipt."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from nightload.operators.merges import union_by_name
from nightload.operators.runs import CALL_KEYS, filter_listings
from nightload.schemas import SCHEMAS
from nightload.session import run_concurrently
from nightload.sources.claims import RunIdConflictError, claim_run
from nightload.sources.landing import RUN_REGISTRY, RUN_TABLE_LIST, require_complete
from nightload.sources.layouts import BY_RUN
from nightload.sources.literals import create_literal_df
from nightload.sources.receipts import (
    RECEIPT_SCHEMA,
    has_receipts,
    build_receipt_aggregates,
    read_receipts,
    write_receipts,
)
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore
from nightload.specs import TableSpec


def submit_run(
    extracted: TableStore,
    landing: TableStore,
    service_id: str,
    sync_id: int,
    synced_at_utc: datetime,
) -> None:
    """Submit a complete extract to the sync's landing area as one run of a service.

    Receipt metrics are observed during the write. The run is registered last, so a sync never sees
    a partially written run. Resubmitting a run overwrites it, but an id that another service owns
    or is concurrently submitting is rejected before any row is written.
    """
    require_complete(extracted)
    _require_sync_id_ownership(landing, service_id, sync_id)
    claim_run(landing, service_id, sync_id)
    spark = landing.spark
    call_key = {"service_id": service_id, "sync_id": sync_id}
    sync_id_col = F.lit(sync_id).cast("bigint").alias("sync_id")
    run_tables = extracted.read(RUN_TABLE_LIST)

    def submit_table(name: str) -> dict:
        df = extracted.read(name).drop(*CALL_KEYS)
        batch = df.select(F.lit(service_id).alias("service_id"), sync_id_col, "*")
        observation = Observation()
        landing.put(
            name,
            sync_id,
            batch.observe(observation, *build_receipt_aggregates(batch.schema)),
            BY_RUN,
        )
        metadata = {"table_name": name, "column_types": batch.schema.simpleString()}
        return call_key | metadata | observation.get

    table_names = [row.table_name for row in run_tables.collect()]
    receipts = run_concurrently(
        spark, [partial(submit_table, name) for name in table_names]
    )
    write_receipts(landing, create_literal_df(spark, receipts, RECEIPT_SCHEMA))
    landing.put(RUN_TABLE_LIST, sync_id, run_tables.select(sync_id_col, "*"), BY_RUN)
    entry = call_key | {"synced_at_utc": synced_at_utc.isoformat()}
    landing.put(
        RUN_REGISTRY,
        sync_id,
        create_literal_df(spark, [entry], SCHEMAS[RUN_REGISTRY]),
        BY_RUN,
    )


def land_batches(
    landing: TableStore, table: TableSpec, rows: DataFrame, runs: DataFrame
) -> DataFrame:
    """Land one table's batches for multiple registered runs in a single write, with receipts.

    Args:
        rows: The batch rows, each with its ``service_id`` and ``sync_id``.
        runs: The expected runs. Any that list the table but have no rows get an empty batch.

    Returns:
        The rows rejected because their run id is not registered to their service.
    """
    registry = landing.read(RUN_REGISTRY).select(*CALL_KEYS).distinct()
    listings = filter_listings(landing.read(RUN_TABLE_LIST), table.listed_names)
    expected_runs = registry.join(runs, CALL_KEYS, "left_semi").join(
        listings, "sync_id", "left_semi"
    )
    with Scratch(landing.spark) as scratch:
        # Validate the per-batch aggregates to avoid shuffling the rows themselves.
        batch_metrics = scratch.save(
            rows.groupBy(*CALL_KEYS).agg(*build_receipt_aggregates(rows.schema))
        )
        unregistered_runs = scratch.save(
            batch_metrics.select(*CALL_KEYS).join(registry, CALL_KEYS, "left_anti")
        )
        valid_df = rows.dropna(subset=CALL_KEYS).join(
            unregistered_runs, CALL_KEYS, "left_anti"
        )
        valid_metrics = batch_metrics.join(registry, CALL_KEYS, "left_semi")
        metrics = scratch.save(
            expected_runs.join(valid_metrics, CALL_KEYS, "full").fillna(
                {"row_count": 0}
            )
        )
        landing.put_runs(table.name, valid_df, metrics.filter("row_count = 0"))
        column_types = F.lit(valid_df.schema.simpleString())
        receipts = metrics.withColumns(
            {"table_name": F.lit(table.name), "column_types": column_types}
        )
        write_receipts(landing, receipts)
    return rows.join(registry, CALL_KEYS, "left_anti")


def _require_sync_id_ownership(
    landing: TableStore, service_id: str, sync_id: int
) -> None:
    """Raise if another service has registered ``sync_id`` or written receipts under it."""
    claims = (
        [landing.read_loads(RUN_REGISTRY, [sync_id])]
        if landing.exists(RUN_REGISTRY)
        else []
    )
    claims += [read_receipts(landing)] if has_receipts(landing) else []
    is_conflict = (F.col("sync_id") == sync_id) & ~F.col("service_id").eqNullSafe(
        service_id
    )
    if claims and (
        owner := union_by_name(claims).filter(is_conflict).select(*CALL_KEYS).first()
    ):
        raise RunIdConflictError(
            f"run {sync_id} belongs to service {owner.service_id!r}"
        )
