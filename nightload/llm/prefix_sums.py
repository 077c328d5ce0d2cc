"""Compute prefix sums without sorting a whole table, or one large group, in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.llm.steps import CheckpointManager
from nightload.operators.joins import null_safe_join


def with_prefix_sum(
    rows: DataFrame,
    group_columns: Sequence[str],
    order_columns: Sequence[str],
    value_column: str,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_column`` within each group.

    ``order_columns`` must have no ties within a group. Rows are range-partitioned, summed within
    each partition, then offset by the group's totals in preceding partitions. The partitions are
    checkpointed first, so that losing an executor cannot change their boundaries between the two
    steps.
    """
    partitioned_df = rows.repartitionByRange(*group_columns, *order_columns)
    partitioned_df = checkpoints.save(
        partitioned_df.withColumn("stretch", F.spark_partition_id())
    )
    partition_keys = [*group_columns, "stretch"]
    offset_window = Window.partitionBy(*group_columns).orderBy("stretch")
    partition_offsets = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum(value_column).alias("total"))
        .select(
            *partition_keys,
            (F.sum("total").over(offset_window) - F.col("total")).alias("stretch_start")
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned_df.withColumn(
        "before", F.sum(value_column).over(running_window) - F.col(value_column)
    )
    return (
        null_safe_join(local_sums, partition_offsets, partition_keys, "inner")
        .withColumn("before", F.expr("before + stretch_start"))
        .drop("stretch", "stretch_start")
    )
