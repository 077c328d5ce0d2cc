"""Repair drift from late inserts, updates and deletes that fall outside the lookback windows.

Source and warehouse are compared by a checksum per service and day, so rows of matching days are
never shuffled. Only the days that differ are extracted, compared row by row, and replaced.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.functions.checksums import row_hash
from nightload.operators.joins import null_safe_join
from nightload.operators.merges import union_by_name
from nightload.plans.progress import require_no_unfinished_job
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore

DAY = ["service_id", "_day"]


def find_drifted_days(
    source: DataFrame, target: DataFrame, date_column: str
) -> DataFrame:
    """Return each ``service_id`` and ``day`` (null included) that differs in the source's columns."""
    rows = _union_with_sign(source, target, date_column)
    signed_hash = F.col("_sign") * row_hash(
        rows.select(*_comparison_columns(source)).schema
    )
    diffs = rows.groupBy(*DAY).agg(
        F.sum("_sign").alias("size"), F.sum(signed_hash).alias("content")
    )
    return diffs.filter("size <> 0 OR content <> 0").selectExpr(
        "service_id", "_day AS day"
    )


def repair_drift(
    source: DataFrame,
    landing: TableStore,
    warehouse: TableStore,
    name: str,
    key_columns: Sequence[str],
    date_column: str,
    service_id: str | None = None,
) -> DataFrame:
    """Reconcile a table with its source by replacing each drifted day, even if it is now empty.

    Args:
        source: All rows of all services or, if ``service_id`` is given, of that service only, in
            which case other services are ignored.
        landing: Receives the source rows of the drifted days, overwriting any earlier repair's.

    Returns:
        Row counts per replaced ``service_id`` and ``day``, for keys found only in the source
        (``missing_rows``), only in the table (``extra_rows``), or in both with different
        values (``stale_rows``).
    """
    require_no_unfinished_job(warehouse)
    warehouse.recover(name)
    source = source.toDF(*map(str.lower, source.columns))
    target = warehouse.read(name)
    if service_id is not None:
        source = source.withColumn("service_id", F.lit(service_id))
        target = warehouse.read_service(name, service_id)
    with Scratch(warehouse.spark) as scratch:
        drifted_days = scratch.save(
            find_drifted_days(source, target, date_column).toDF(*DAY)
        )

        def join_drifted_days(rows: DataFrame, how: str) -> DataFrame:
            dated_rows = rows.withColumn("_day", F.to_date(date_column))
            return null_safe_join(dated_rows, drifted_days, DAY, how).drop("_day")

        landing.replace(
            resent_days_table_name(name),
            join_drifted_days(source, "left_semi").drop("sync_id"),
        )
        source_rows = landing.read(resent_days_table_name(name))
        target_rows = scratch.save(join_drifted_days(target, "semi"))
        counts = _count_differences(
            source_rows, target_rows, key_columns, date_column, scratch
        )
        report = Scratch(warehouse.spark).save(counts)
        partitions = warehouse.layout(name).partitions_of(
            union_by_name([target_rows, source_rows])
        )
        warehouse.rewrite(
            name,
            partitions,
            lambda rows: union_by_name(
                [join_drifted_days(rows, "left_anti"), source_rows]
            ),
        )
    return report


def resent_days_table_name(name: str) -> str:
    """Return the name of the landing table that holds the days re-extracted by a repair."""
    return f"{name}_resent"


def _comparison_columns(source: DataFrame) -> list[str]:
    return [f"`{column}`" for column in source.columns if column != "sync_id"]


def _union_with_sign(
    source: DataFrame, target: DataFrame, date_column: str
) -> DataFrame:
    """Union source and target with a ``_sign`` of +1 and -1, so identical rows sum to zero."""
    rows = union_by_name(
        [source.withColumn("_sign", F.lit(1)), target.withColumn("_sign", F.lit(-1))]
    )
    return rows.select(
        *_comparison_columns(source), "_sign", F.to_date(date_column).alias("_day")
    )


def _count_differences(
    source: DataFrame,
    target: DataFrame,
    key_columns: Sequence[str],
    date_column: str,
    scratch: Scratch,
) -> DataFrame:
    join_keys = list(dict.fromkeys(["service_id", *key_columns]))
    unmatched = scratch.save(
        _union_with_sign(source, target, date_column)
        .groupBy(*_comparison_columns(source), "_day")
        .agg(F.expr("sum(_sign) AS _surplus"))
        .filter("_surplus <> 0")
        .groupBy(*join_keys, "_day")
        .agg(
            F.expr("sum(greatest(_surplus, 0)) _new"),
            F.expr("sum(greatest(-_surplus, 0)) _old"),
        )
    )
    update_flags = unmatched.groupBy(*join_keys).agg(
        F.expr("any(_new > 0) AND any(_old > 0) AS _edited")
    )
    return (
        null_safe_join(unmatched, scratch.save(update_flags), join_keys, "inner")
        .groupBy("service_id", F.col("_day").alias("day"))
        .agg(
            F.expr("sum(if(_edited, 0, _new)) AS missing_rows"),
            F.expr("sum(if(_edited, 0, _old)) AS extra_rows"),
            F.expr("sum(if(_edited, greatest(_new, _old), 0)) AS stale_rows"),
        )
    )
