"""Write and verify seals, the manifests of runs delivered as CSV files.

The pre-load call purges rows before any file is loaded, so a missing, truncated or in-flight file
would cause data loss. The sender therefore seals a run after writing all its files, and each phase
holds the run unless the landed files match the seal. A seal records each table's line count and
checksum, which are independent of line order and of how lines are split across files.
"""

from time import time_ns

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.functions.checksums import CHECKSUM_TYPE
from nightload.operators.merges import max_row_per_key, union_by_name
from nightload.operators.runs import IS_ACCEPTED, CALL_KEYS
from nightload.plans import holds
from nightload.sources.landed_files import measure_lines, measure_small_files
from nightload.sources.receipts import BATCH_KEY
from nightload.sources.run_folders import find_mounted_run_files, list_run_files
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore

SEALS_TABLE = "seals"
# Larger files use Spark's reader, which can split them across tasks.
MAX_SMALL_FILE_BYTES = 1 << 20
SEAL_SCHEMA = f"""service_id STRING, sync_id BIGINT,
                   tables ARRAY<STRUCT<table_name STRING, lines BIGINT, checksum {CHECKSUM_TYPE}>>"""


def seal_runs(
    source_store: TableStore, calls: DataFrame, landing: TableStore | None = None
) -> None:
    """Seal the files in ``source_store`` for each run in ``calls``, regardless of what wrote them.

    A run without files is sealed as empty, and resealing a run supersedes its previous seal. Once a
    service has sealed a run, its later runs are held until they are sealed.

    Args:
        landing: Destination of the files, and therefore of the seals, if not ``source_store``.
    """
    calls = calls.select("service_id", F.col("sync_id").cast("bigint")).distinct()
    with Scratch(source_store.spark) as scratch:
        checksums = calls.join(
            _compute_checksums(source_store, calls, scratch), CALL_KEYS, "left"
        )
        entry = F.when(
            F.col("table_name").isNotNull(), F.struct("table_name", "lines", "checksum")
        )
        seals = checksums.groupBy(*CALL_KEYS).agg(
            F.array_sort(F.collect_list(entry)).alias("tables")
        )
        seals.write.parquet(
            (
                (landing or source_store).root / SEALS_TABLE / f"written_ns={time_ns()}"
            ).path
        )


def read_seals(landing: TableStore) -> DataFrame:
    """Return the latest seal for each run."""
    reader = landing.spark.read.schema(f"{SEAL_SCHEMA}, written_ns BIGINT")
    all_seals = reader.parquet((landing.root / SEALS_TABLE).path)
    return max_row_per_key(all_seals, CALL_KEYS, ["written_ns"]).drop("written_ns")


def hold_broken_seals(
    call_outcomes: DataFrame, landing: TableStore, scratch: Scratch
) -> DataFrame:
    """Hold each service's accepted calls, starting at the first that fails seal verification.

    Only the files of accepted calls are read. Services that have never sealed a run are not checked.
    """
    if not (landing.root / SEALS_TABLE).exists():
        return call_outcomes
    call_outcomes = scratch.save(call_outcomes)
    seals = read_seals(landing)
    accepted_calls = call_outcomes.filter(IS_ACCEPTED).select(*CALL_KEYS)
    sealed = scratch.save(seals.join(accepted_calls, CALL_KEYS, "left_semi"))
    first_sealed = seals.groupBy("service_id").agg(
        F.min("sync_id").alias("first_sealed")
    )
    unsealed = (
        accepted_calls.join(sealed, CALL_KEYS, "left_anti")
        .join(first_sealed, "service_id")
        .filter("sync_id > first_sealed")
        .select(*CALL_KEYS, F.lit(holds.NOT_SEALED).alias("fault"))
    )
    faults = union_by_name(
        [
            unsealed,
            _compare_with_seals(sealed, _compute_checksums(landing, sealed, scratch)),
        ]
    )
    return scratch.save(holds.hold_calls(call_outcomes, faults))


def _compute_checksums(
    area: TableStore, calls: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute ``lines`` and ``checksum`` for each table with files, per run in ``calls``."""
    checksum_fn = (
        _compute_mounted_checksums
        if area.root.local_path()
        else _compute_listed_checksums
    )
    totals = (F.sum(name).alias(name) for name in ("lines", "checksum"))
    return checksum_fn(area, calls, scratch).groupBy(*BATCH_KEY).agg(*totals)


def _compute_listed_checksums(
    area: TableStore, calls: DataFrame, scratch: Scratch
) -> DataFrame:
    files = scratch.save(list_run_files(area).join(calls, CALL_KEYS, "left_semi"))
    file_stats = measure_lines(
        area.spark, [file.path for file in files.select("path").collect()]
    )
    return file_stats.join(files, "file_name")


def _compute_mounted_checksums(
    area: TableStore, calls: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute per-file checksums, listing and reading small CSV files directly on the executors.

    Only the paths of the remaining files are collected to the driver.
    """
    non_empty_files = find_mounted_run_files(area).filter("size_bytes > 0").drop("name")
    files = scratch.save(non_empty_files.join(calls, CALL_KEYS, "left_semi"))
    is_small_csv = F.col("path").endswith(".csv") & (
        F.col("size_bytes") <= MAX_SMALL_FILE_BYTES
    )
    parallelism = area.spark.sparkContext.defaultParallelism
    file_stats = [
        measure_small_files(files.filter(is_small_csv).repartition(parallelism))
    ]
    if remaining_paths := [
        file.path for file in files.filter(~is_small_csv).select("path").collect()
    ]:
        path = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
        path = F.regexp_replace(path, "^file:/+", "file:/")
        file_stats.append(
            measure_lines(area.spark, remaining_paths).withColumn("path", path)
        )
    return union_by_name(file_stats).join(files, "path")


def _compare_with_seals(seals: DataFrame, actual: DataFrame) -> DataFrame:
    """Return a ``fault`` for each batch in ``seals`` or ``actual``, or null if the two match."""
    expected = seals.selectExpr(
        *CALL_KEYS, "inline(tables) AS (table_name, sent_lines, sent_checksum)"
    )
    fault = (
        F.when(F.expr("lines IS NULL"), holds.BATCH_MISSING)
        .when(F.expr("sent_lines IS NULL"), holds.NO_RECEIPT)
        .when(F.expr("lines <> sent_lines"), holds.LINE_COUNT_MISMATCH)
        .when(F.expr("checksum <> sent_checksum"), holds.CONTENT_MISMATCH)
    )
    joined = expected.join(actual, BATCH_KEY, "full")
    return joined.select(*CALL_KEYS, F.concat(fault, "table_name").alias("fault"))
