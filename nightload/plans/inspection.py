"""Validate batch completeness and schema compatibility before a run purges any rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightload.operators.merges import union_by_name
from nightload.operators.runs import CALL_KEYS
from nightload.plans.batches import Batches
from nightload.plans.holds import (
    BATCH_MISSING,
    CONTENT_MISMATCH,
    ROW_COUNT_MISMATCH,
    HELD_PREFIX,
    NO_RECEIPT,
)
from nightload.sources.receipts import build_receipt_aggregates
from nightload.sources.store import TableStore
from nightload.sources.widening import SchemaConflictError
from nightload.specs import TableSpec


def find_delivery_faults(
    table_name: str, batches: Batches, runs: DataFrame
) -> DataFrame:
    """Return each run's batch ``fault``, or null, for a listed table with one directory per run.

    A batch that exists only in quarantine needs no receipt, but must match it if one remains.
    """
    parts = batches.parts or [runs.limit(0)]
    actual = union_by_name(
        part.groupBy(*CALL_KEYS).agg(*build_receipt_aggregates(part.schema))
        for part in parts
    )
    folders = batches.folders.withColumn("has_folder", F.lit(True))
    joined = runs.join(actual, CALL_KEYS, "left").join(folders, "sync_id", "left")
    fault = F.when(F.expr("has_folder IS NULL AND row_count IS NULL"), BATCH_MISSING)
    if batches.receipts is not None:
        expected = batches.receipts.select(
            *CALL_KEYS, F.struct("row_count", "checksum").alias("sent")
        )
        joined = joined.join(expected, CALL_KEYS, "left")
        fault = (
            fault.when(F.expr("sent IS NULL AND has_folder"), NO_RECEIPT)
            .when(
                F.expr("sent.row_count <> coalesce(row_count, 0)"), ROW_COUNT_MISMATCH
            )
            .when(F.expr("sent.checksum <> checksum"), CONTENT_MISMATCH)
        )
    return joined.select(*CALL_KEYS, F.concat(fault, F.lit(table_name)).alias("fault"))


@dataclass(frozen=True)
class SchemaCheckResult:
    """The schema-compatible batch ``parts``, and ``faults`` for runs with incompatible parts."""

    parts: list[DataFrame]
    faults: list[DataFrame]


def check_schema_compatibility(
    table: TableSpec, parts: Sequence[DataFrame], runs: DataFrame, warehouse: TableStore
) -> SchemaCheckResult:
    """Validate the batch parts of ``runs`` against the table schema, oldest run first.

    A part is compatible if it has every column named in the table spec and its types match the
    stored types or differ only in width. The oldest run determines the type of a new column.
    """
    name, schema, layout = table.name, StructType(), table.layout
    if warehouse.exists(name):
        schema, layout = warehouse.schema(name), warehouse.layout(name)
    distinct_schemas = {
        s.simpleString() for s in [schema, *(part.schema for part in parts)] if s
    }
    if len(distinct_schemas) > 1:
        # A new table is created even if all landed data is rejected.
        parts = _get_parts_for_runs(runs, parts) or ([] if schema else parts[:1])
    result = SchemaCheckResult([], [])
    for part in parts:
        try:
            if missing_columns := sorted(table.named_columns - set(part.columns)):
                raise SchemaConflictError(
                    f"{name} arrives without {', '.join(missing_columns)}"
                )
            schema = layout.widen(name, schema, part.schema)
            result.parts.append(part)
        except SchemaConflictError as conflict:
            affected_runs = runs.join(
                part.select(*CALL_KEYS).distinct(), CALL_KEYS, "left_semi"
            )
            result.faults.append(
                affected_runs.select(
                    *CALL_KEYS, F.lit(f"{HELD_PREFIX}{conflict}").alias("fault")
                )
            )
    return result


def _get_parts_for_runs(runs: DataFrame, parts: Sequence[DataFrame]) -> list[DataFrame]:
    """Return the parts that contain rows from ``runs``, ordered by their oldest such run.

    Collects one row per matching part to the driver.
    """
    part_keys = union_by_name(
        part.select(*CALL_KEYS, F.lit(i).alias("part")) for i, part in enumerate(parts)
    )
    min_sync_ids = (
        part_keys.join(runs, CALL_KEYS, "left_semi")
        .groupBy("part")
        .agg(F.min("sync_id"))
    )
    return [
        parts[index]
        for index, _ in sorted(min_sync_ids.collect(), key=lambda row: row[::-1])
    ]
