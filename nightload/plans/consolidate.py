"""Combine the tables of a chain's shops into one consolidated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.operators.chains import with_chain
from nightload.operators.merges import replace_groups, union_by_name
from nightload.sources.layouts import Layout
from nightload.sources.literals import create_literal_df
from nightload.sources.store import TableStore

BY_TARGET = Layout(("merge_target",), per="text", task_rows=200_000)


def consolidate(
    rows: DataFrame,
    services: DataFrame,
    stores: DataFrame,
    warehouse: TableStore,
    name: str,
) -> None:
    """Replace the consolidated rows of the given ``services``, partitioned by merge target.

    Other services' rows are unchanged. A service whose target changed is removed from the old one.
    """
    enriched = _with_chain_skew_aware(rows, services, stores).filter(
        "merge_target IS NOT NULL"
    )
    if not warehouse.exists(name):
        warehouse.replace(name, enriched, BY_TARGET)
        return
    warehouse.recover(name)
    service_ids = services.select("service_id")
    previous_targets = (
        warehouse.read(name)
        .join(service_ids, "service_id", "left_semi")
        .select("merge_target")
    )
    affected_partitions = BY_TARGET.partitions_of(
        previous_targets.union(enriched.select("merge_target"))
    )
    warehouse.rewrite(
        name,
        affected_partitions,
        lambda existing: replace_groups(existing, service_ids, enriched),
    )


def read_target(warehouse: TableStore, name: str, merge_target: str) -> DataFrame:
    """Read one chain's consolidated rows, scanning only its partition."""
    target_df = create_literal_df(
        warehouse.spark, [{"merge_target": merge_target}], "merge_target STRING"
    )
    rows = warehouse.read(name, BY_TARGET.partitions_of(target_df))
    return rows.filter(F.col("merge_target") == merge_target)


def _with_chain_skew_aware(
    rows: DataFrame, services: DataFrame, stores: DataFrame
) -> DataFrame:
    """Apply ``with_chain``, broadcasting the settings of the few shops too large for one task."""
    row_counts = rows.filter("service_id IS NOT NULL").groupBy("service_id").count()
    skewed_ids = [
        row.service_id
        for row in row_counts.filter(F.col("count") > BY_TARGET.task_rows).collect()
    ]
    if not skewed_ids:
        return with_chain(rows, services, stores)
    is_skewed = F.col("service_id").isin(skewed_ids).eqNullSafe(True)
    settings = (F.broadcast(table.filter(is_skewed)) for table in (services, stores))
    non_skewed = with_chain(rows.filter(~is_skewed), services, stores)
    return union_by_name([non_skewed, with_chain(rows.filter(is_skewed), *settings)])
