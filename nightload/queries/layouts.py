"""Partitioning strategies for reading and rewriting tables, and their costs."""

from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.functions.totals import total
from nightload.operators.merges import union_by_name
from nightload.operators.refresh import TableRefresh
from nightload.plans.relayout import (
    balance_table,
    build_balanced_layout,
    compute_refresh_stats,
    compute_rewrite_cost,
    isolate_full_refreshes,
)
from nightload.plans.sync import run_sync
from nightload.queries.common import create_scratch_warehouse, get_pending_policies
from nightload.session import run_concurrently
from nightload.sources.dataset import Dataset
from nightload.sources.layouts import BUCKET_COLUMN
from nightload.sources.read_ranges import build_partition_predicates
from nightload.sources.scratch import Scratch
from nightload.specs import POS_ITEMS

BUCKETS, CONNECTIONS = 16, 8
BY_DATE_LAYOUT = replace(POS_ITEMS.layout, service_buckets=1)
# Skewed keys of the source tables: walk-in customers, documents never edited, and best sellers.
READ_KEYS = [
    ("ticket_headers", ("customer_id", "ticket_id")),
    ("ticket_headers", ("modified_at", "ticket_id")),
    ("ticket_lines", ("article_id", "line_id")),
]


def table_relayout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the stored POS rows into 16 size-balanced buckets, then sync the table.

    Returns each service's ``bucket`` as read from the partition directories, its row counts in
    that bucket before and after the sync, and the final total ``amount``.
    """
    data = Dataset(spark, data_dir, offered=[POS_ITEMS.name])
    warehouse = create_scratch_warehouse(
        data, [replace(POS_ITEMS, layout=BY_DATE_LAYOUT)]
    )
    refresh_stats = compute_refresh_stats(data, POS_ITEMS, warehouse.read("services"))
    balance_table(warehouse, POS_ITEMS.name, BUCKETS, refresh_stats)
    grouped = warehouse.read_tagged(POS_ITEMS.name).groupBy("service_id", BUCKET_COLUMN)
    stored_counts = Scratch(spark).save(grouped.agg(F.expr("count(*) AS stored")))
    run_sync(data, warehouse, [POS_ITEMS])
    synced_rows = warehouse.read_tagged(POS_ITEMS.name).selectExpr("*", "1 AS final")
    return (
        union_by_name([stored_counts, synced_rows])
        .groupBy("service_id", F.col(BUCKET_COLUMN).cast("int").alias("bucket"))
        .agg(
            total("stored", "bigint").alias("stored_rows"),
            F.expr("count(final) AS final_rows"),
            total("amount").alias("amount"),
        )
    )


def rewrite_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored POS rows that pending runs would rewrite under each of five layouts.

    ``unchanged_rows`` are rewritten only because they share a partition with a change, so fewer
    means less write amplification. Each layout is evaluated for ``all`` pending runs, whose backlog
    spans many dates, and for ``one night``, their most common run date. Nothing is published.
    """
    data = Dataset(spark, data_dir)
    scratch = Scratch(spark)
    stored = data.stored(POS_ITEMS.name)
    landed = data.landed(POS_ITEMS.name)
    pending = scratch.save(get_pending_policies(data))
    peak_date = pending.select(F.mode("run_date", deterministic=True).alias("run_date"))
    refreshes = {
        scenario: TableRefresh(POS_ITEMS, stored, landed, policies).apply(scratch)
        for scenario, policies in (
            ("all", pending),
            ("one night", pending.join(peak_date, "run_date")),
        )
    }
    refresh_stats = compute_refresh_stats(data, POS_ITEMS, data.read("services"))
    layouts = {
        "dates": BY_DATE_LAYOUT,
        "full refreshes apart": isolate_full_refreshes(
            POS_ITEMS.layout, refresh_stats, scratch
        ),
        "hashed buckets": replace(BY_DATE_LAYOUT, service_buckets=BUCKETS),
        "buckets by size": build_balanced_layout(
            BY_DATE_LAYOUT, stored, BUCKETS, None, scratch
        ),
        "buckets by size and habit": build_balanced_layout(
            BY_DATE_LAYOUT, stored, BUCKETS, refresh_stats, scratch
        ),
    }

    def compute_cost(scenario: str, layout: str) -> DataFrame:
        metrics = compute_rewrite_cost(stored, refreshes[scenario], layouts[layout])
        return scratch.save(
            metrics.selectExpr(f"'{scenario}' AS runs", f"'{layout}' AS layout", "*")
        )

    return union_by_name(
        run_concurrently(
            spark,
            [partial(compute_cost, *args) for args in product(refreshes, layouts)],
        )
    )


def source_read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-partition source tables on skewed keys for eight connections and count rows per range.

    The histogram queries that would go to a database run against the Parquet tables instead.
    """
    data = Dataset(spark, data_dir)

    def count_rows_per_range(table: str, key: tuple[str, ...]) -> DataFrame:
        df = data.read(table)
        predicates = build_partition_predicates(
            lambda sql: spark.sql(sql, source=df), "{source}", key, CONNECTIONS
        )
        count_exprs = (
            F.struct(
                F.lit(predicate).alias("condition"),
                F.count_if(F.expr(predicate)).alias("row_count"),
            )
            for predicate in predicates
        )
        counts = df.select(F.array(*count_exprs).alias("ranges")).select(
            F.posexplode("ranges")
        )
        label_columns = F.lit(table).alias("table_name"), F.lit(", ".join(key)).alias(
            "split_by"
        )
        return counts.select(*label_columns, F.col("pos").alias("range_no"), "col.*")

    return union_by_name(count_rows_per_range(table, key) for table, key in READ_KEYS)
