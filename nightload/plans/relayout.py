"""Repartition an existing table to reduce write amplification during syncs."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.operators.ordered import assign_consecutive_ids
from nightload.operators.refresh import RefreshResult
from nightload.operators.runs import filter_listings, get_run_policies
from nightload.plans.admission import is_the_syncs_own
from nightload.plans.progress import require_no_unfinished_job
from nightload.plans.reporting_dates import LOAD_HISTORY
from nightload.sources.landing import RUN_REGISTRY, RUN_TABLE_LIST
from nightload.sources.layouts import BUCKET_COLUMN, Layout
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore
from nightload.specs import TableSpec

# Maximum number of services per window partition when computing cumulative sizes.
SERVICES_PER_BLOCK = 100_000


def relayout(warehouse: TableStore, name: str, layout: Layout) -> None:
    """Change a table's layout. Later jobs use the new layout regardless of the table spec."""
    if is_the_syncs_own(name) or name == LOAD_HISTORY:
        raise ValueError(f"the sync relies on the folders of {name}")
    require_no_unfinished_job(warehouse)
    warehouse.relayout(name, layout)


def balance_table(
    warehouse: TableStore,
    name: str,
    buckets: int,
    refresh_stats: DataFrame | None = None,
) -> None:
    """Split a table's partitions into service ``buckets`` using ``build_balanced_layout``."""
    warehouse.recover(name)
    with Scratch(warehouse.spark) as scratch:
        rows = warehouse.read(name)
        layout = warehouse.layout(name)
        relayout(
            warehouse,
            name,
            build_balanced_layout(layout, rows, buckets, refresh_stats, scratch),
        )


def compute_refresh_stats(
    history: TableStore, table: TableSpec, services: DataFrame | None = None
) -> DataFrame:
    """Compute each service's full refresh ``share`` and average ``days`` as a ``habit`` struct.

    ``history`` contains the run registry and run table lists, like a landing area. If ``services``
    is given, the sync date precedes ``days`` in the struct, because lagging services will resend
    older dates.
    """
    runs = history.read(RUN_REGISTRY).withColumn("run_date", F.lit(None).cast("date"))
    listings = filter_listings(history.read(RUN_TABLE_LIST), table.listed_names)
    stats_expr = F.expr(
        "struct(avg(int(mode = 'full')) AS share, avg(days) AS days) AS habit"
    )
    refresh_stats = (
        get_run_policies(runs, listings).groupBy("service_id").agg(stats_expr)
    )
    if services is None:
        return refresh_stats
    joined = refresh_stats.join(services, "service_id", "left")
    return joined.selectExpr(
        "service_id", "struct(habit.share, sync_date, habit.days) AS habit"
    )


def isolate_full_refreshes(
    layout: Layout, refresh_stats: DataFrame, scratch: Scratch
) -> Layout:
    """Return a layout that reserves an eighth of its buckets for services with any full refresh.

    A full refresh rewrites every date in its bucket. No row counts are needed, so this is suitable
    for an initial load.
    """
    num_reserved = math.ceil(layout.service_buckets / 8)
    path = scratch.new_path()
    bucket_sql = f"int(pmod(xxhash64(service_id), {num_reserved})) AS {BUCKET_COLUMN}"
    refresh_stats.filter("habit.share > 0").selectExpr(
        "service_id", bucket_sql
    ).write.parquet(path)
    return replace(layout, placement=path, reserved_buckets=num_reserved)


def build_balanced_layout(
    layout: Layout,
    rows: DataFrame,
    buckets: int,
    refresh_stats: DataFrame | None,
    scratch: Scratch,
) -> Layout:
    """Return a layout that assigns the services in ``rows`` to buckets by row count.

    A service with at least ``1 / buckets`` of the rows gets a dedicated bucket. The rest are sorted
    and split into equal-sized ranges, so a bucket exceeds its target size by at most one service.
    They are sorted by ``refresh_stats``, if given, because one full refresh rewrites every date for
    all services in its bucket.
    """
    sizes = rows.groupBy("service_id").agg(F.expr("count(*) AS size"))
    if refresh_stats is None:
        refresh_stats = sizes.limit(0).selectExpr("service_id", "0 AS habit")
    sizes = scratch.save(sizes.join(refresh_stats, "service_id", "left"))
    is_large = F.col("size") * buckets >= (sizes.select(F.sum("size")).first()[0] or 0)
    shared_size = F.when(is_large, 0).otherwise(F.col("size"))
    num_dedicated, num_shared_rows = sizes.select(
        F.count_if(is_large), F.sum(shared_size)
    ).first()

    sort_keys = [~is_large, "habit", "service_id"]
    ranked = assign_consecutive_ids(sizes, sort_keys, "place", 0, scratch).withColumns(
        {"block": F.expr(f"place div {SERVICES_PER_BLOCK}"), "size": shared_size}
    )
    block_offset = F.sum("size").over(Window.orderBy("block")) - F.col("size")
    block_sizes = ranked.groupBy("block").agg(F.sum("size").alias("size"))
    offset_in_block = F.sum("size").over(
        Window.partitionBy("block").orderBy("place")
    ) - F.col("size")
    shared_bucket = f"{num_dedicated} + (earlier + inside) * {buckets - num_dedicated} div {num_shared_rows or 1}"
    assignments = (
        ranked.withColumn("inside", offset_in_block)
        .join(block_sizes.select("block", block_offset.alias("earlier")), "block")
        .selectExpr(
            "service_id",
            f"int(if(place < {num_dedicated}, place, {shared_bucket})) AS {BUCKET_COLUMN}",
        )
    )
    path = scratch.new_path()
    assignments.write.parquet(path)
    if layout.split_by in ((), ("service_id",)):
        layout = Layout.hashed("service_id", folders=1)
    num_reserved = min(num_dedicated, buckets - 1)
    return replace(
        layout, service_buckets=buckets, placement=path, reserved_buckets=num_reserved
    )


def compute_rewrite_cost(
    existing: DataFrame, refresh_result: RefreshResult, layout: Layout
) -> DataFrame:
    """Return one row of write amplification metrics for publishing a refresh under ``layout``.

    Existing rows count as ``rewritten`` if their partition is rewritten, and also as ``unchanged``
    if the refresh retains them.
    """
    is_affected = layout.in_partitions(
        layout.partitions_of(refresh_result.changed(layout.decided_by))
    )
    refreshed = refresh_result.rewritten(
        existing.withColumn("sync_id", F.expr("bigint(NULL)"))
    )
    combined = existing.withColumn("_before", F.lit(True)).unionByName(
        refreshed.filter("sync_id IS NULL").withColumn("_before", F.lit(False))
    )
    by_partition = layout.tag(combined).groupBy(
        layout.partition, is_affected.alias("touched")
    )
    sizes = by_partition.agg(
        F.expr("count_if(_before) AS size"), F.expr("count_if(!_before) AS kept")
    )
    return sizes.selectExpr(
        "count(*) AS folders",
        "count_if(touched) AS rewritten_folders",
        "coalesce(sum(size), 0) AS stored_rows",
        "coalesce(sum(if(touched, size, 0)), 0) AS rewritten_rows",
        "coalesce(sum(if(touched, kept, 0)), 0) AS unchanged_rows",
    )
