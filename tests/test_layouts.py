"""Tests for data distribution and pruning with balanced buckets, key ranges and read ranges."""

from collections import defaultdict
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from nightload.plans import relayout
from nightload.plans.setup import initial_load
from nightload.plans.submit import submit_run
from nightload.plans.sync import run_sync
from nightload.plans.tables import publish_upsert
from nightload.queries import layouts, layouts_sql
from nightload.sources.dataset import Dataset
from nightload.sources.definitions import Definition
from nightload.sources.layouts import BUCKET_COLUMN, PARTITION_COLUMN, Layout
from nightload.sources.read_ranges import build_partition_predicates
from nightload.sources.scratch import Scratch
from nightload.specs import POS_ITEMS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    to_multiset,
    make_extract,
    make_df,
    items,
    land,
    seed_services,
    spoiled,
)


def assert_balanced(assignments: list[tuple[int, int]], num_buckets: int) -> None:
    """Given (bucket, size) per service, assert large ones are isolated and no bucket is too big."""
    total = sum(size for _, size in assignments)
    sizes_by_bucket = defaultdict(list)
    for bucket, size in assignments:
        sizes_by_bucket[bucket] += [size] if size else []
    assert set(sizes_by_bucket) <= set(range(num_buckets))
    for sizes in filter(None, sizes_by_bucket.values()):
        assert len(sizes) == 1 or max(sizes) * num_buckets < total
        assert (sum(sizes) - max(sizes)) * num_buckets <= total


def list_files_outside_partition(table, partition_dir: str) -> list[Path]:
    return [
        file
        for file in Path(table.path).glob("[!_]*/**/part-*")
        if partition_dir not in file.parts
    ]


@pytest.mark.parametrize(
    "sizes", [[], [5] * 4, [400, *range(1, 41)], [30, 30, 30, 1, 1]]
)
def test_bucket_assignment_respects_size_bounds(spark, monkeypatch, sizes):
    monkeypatch.setattr(relayout, "SERVICES_PER_BLOCK", 7)
    services_df = make_df(
        spark, "service_id STRING, size INT", *zip([None, *range(99)], sizes)
    )
    df = services_df.selectExpr("service_id", "explode(sequence(1, size))")
    layout = relayout.build_balanced_layout(Layout(), df, 4, None, Scratch(spark))
    row_counts = to_multiset(layout.tag(df), "service_id", BUCKET_COLUMN)
    assert sorted(row_counts.values()) == sorted(sizes)
    assert_balanced([(bucket, size) for (_, bucket), size in row_counts.items()], 4)


def test_lookups_and_syncs_use_stored_bucket_assignment(spark, landing, store):
    stored_rows = [("hot", None, "2021-01-03")] * 6 + [
        (service, None, "2021-01-03") for service in "abc"
    ]
    seed_services(store, {"service_id": "a"}, {"service_id": "new"})
    store.create("pos_items", items(spark, *stored_rows), POS_ITEMS.layout)
    relayout.balance_table(store, "pos_items", 2)
    table = store.location("pos_items")
    with spoiled(*list_files_outside_partition(table, f"{BUCKET_COLUMN}=0")):
        assert store.read_service("pos_items", "hot").count() == 6

    batch_rows = [("a", 1, "2021-01-04"), ("new", 2, "2021-01-03")]
    runs = [
        (sync_id, service, {"pos_items": "-1"}) for service, sync_id, _ in batch_rows
    ]
    land(landing, runs, pos_items=items(spark, *batch_rows))
    with spoiled(*list_files_outside_partition(table, f"{BUCKET_COLUMN}=1")):
        run_sync(landing, store, [POS_ITEMS])
    result_df = store.read("pos_items").select("service_id", "sync_id", "sale_date")
    assert_rows(result_df, *stored_rows[:6], *stored_rows[7:], *batch_rows)


def test_initial_load_buckets_full_refresh_services_separately(spark, landing, store):
    land(
        landing,
        [(1, "a", {"pos_items": "-1"}), (2, "c", {"pos_items": "5", "articles": "-1"})],
    )
    initial_load(
        store,
        POS_ITEMS,
        items(spark, *((service, None, None) for service in "abc")),
        landing,
    )
    assignments_df = store.read_tagged("pos_items").select("service_id", BUCKET_COLUMN)
    assert_rows(assignments_df, ("a", "0"), ("b", "1"), ("c", "1"))


@pytest.mark.parametrize("failing_in", ["_stand_ins", "t.parquet"])
def test_table_stays_readable_when_relayout_fails(
    spark, store, monkeypatch, failing_in
):
    def write_or_fail(definition, table, original_write=Definition.write):
        if failing_in in table.path:
            raise OSError("the storage went away")
        original_write(definition, table)

    rows = [("a", 1), ("a", 1), ("b", None), (None, 3)]
    store.create("t", make_df(spark, "service_id STRING, n INT", *rows), Layout(("n",)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Definition, "write", write_or_fail)
        relayout.balance_table(store, "t", 2)
    assert_rows(store.read("t"), *rows)

    store.append("t", make_df(spark, "service_id STRING, n INT", ("c", 4)))
    assert_rows(store.read("t"), *rows, ("c", 4))
    assert spark.read.parquet(store.location("t").path).count() == 5


def test_small_upsert_for_large_service_rewrites_only_affected_range(
    spark, landing, store, tmp_path
):
    def submit_and_sync(sync_id: int, df) -> None:
        extract = make_extract(tmp_path / str(sync_id), "lines", df, key=["id"])
        submit_run(extract, landing, "it's ${large}", sync_id, datetime(2024, 1, 22))
        run_sync(landing, store)

    seed_services(store, {"service_id": "it's ${large}"})
    submit_and_sync(1, spark.range(800).selectExpr("id", "0 AS n"))
    assert (
        list(to_multiset(store.read_tagged("lines"), PARTITION_COLUMN).values())
        == [100] * 8
    )
    with spoiled(
        *list_files_outside_partition(store.location("lines"), f"{PARTITION_COLUMN}=7")
    ):
        submit_and_sync(2, spark.range(798, 803).selectExpr("id", "1 AS n"))
    assert_rows(
        store.read("lines").select("id", "n"), *((i, int(i > 797)) for i in range(803))
    )


def test_oversized_range_is_split_without_rewriting_other_ranges(spark, store):
    def make_batch(start: int, end: int, version: int):
        return spark.range(start, end).selectExpr(
            "id", f"sha2(string(id), 256) || {version} text"
        )

    store.create(
        "t",
        make_batch(0, 200, 0),
        replace(Layout.ranged("id", folders=2), folder_bytes=40_000),
    )
    with spoiled(
        *list_files_outside_partition(store.location("t"), f"{PARTITION_COLUMN}=1")
    ):
        publish_upsert(store, "t", make_batch(150, 1500, 1), ["id"], [])
    sizes = to_multiset(store.read_tagged("t"), PARTITION_COLUMN)
    assert len(sizes) > 4 and max(sizes.values()) < 500

    publish_upsert(
        store, "t", make_batch(0, 1500, 2).filter("id % 100 = 7"), ["id"], []
    )
    versions_df = store.read("t").selectExpr("id", "int(right(text, 1))")
    assert_rows(
        versions_df, *((i, 2 if i % 100 == 7 else int(i >= 150)) for i in range(1500))
    )


@pytest.mark.parametrize(
    "key",
    [
        "CASE WHEN id < 200 THEN NULL WHEN id < 500 THEN 7 WHEN id = 799 THEN 1L << 62 ELSE id END",
        "CAST(id * id / 1000 - 50 AS DECIMAL(10,3))",
        "DATE '2021-01-04' - int(8000 / (id + 1))",
    ],
    ids=["nulls, a hot value and an outlier", "decimals", "dates"],
)
def test_read_ranges_cover_skewed_table_evenly_without_overlap(spark, key):
    df = Scratch(spark).save(
        spark.range(800, numPartitions=1).selectExpr(f"{key} AS k", "id")
    )
    predicates = build_partition_predicates(
        lambda sql: spark.sql(sql, t=df), "{t}", ["k", "id"], 4
    )
    match_counts = to_multiset(df.select(*map(F.expr, predicates)))
    assert all(sorted(flags) == [False, False, False, True] for flags in match_counts)
    assert list(match_counts.values()) == pytest.approx([200] * 4, abs=25)
    assert (
        len(
            build_partition_predicates(
                lambda sql: spark.sql(sql, t=df.limit(0)), "{t}", ["k"], 4
            )
        )
        == 1
    )


def test_source_tables_are_read_in_balanced_ranges(spark, data_dir):
    grouped_ranges = layouts.source_read_ranges(spark, data_dir).groupBy(
        "table_name", "split_by"
    )
    for table, _, sizes in grouped_ranges.agg(F.collect_list("row_count")).collect():
        assert sum(sizes) == Dataset(spark, data_dir).read(table).count()
        assert max(sizes) < 1.15 * sum(sizes) / layouts.CONNECTIONS


def test_pos_table_relayout_is_balanced_and_preserves_sync_results(spark, data_dir):
    result_df = Scratch(spark).save(layouts.table_relayout(spark, data_dir))
    assert_matches_sql(
        result_df.drop("bucket"), layouts_sql.TILL_ROWS_PER_SERVICE, data_dir
    )
    assert_balanced(
        result_df.select("bucket", "stored_rows").collect(), layouts.BUCKETS
    )


def test_bucketing_by_refresh_pattern_reduces_write_amplification(spark, data_dir):
    preview_df = layouts.rewrite_preview(spark, data_dir).filter("runs = 'all'")
    costs = {row.layout: row for row in preview_df.collect()}
    assert len({row.rewritten_rows - row.unchanged_rows for row in costs.values()}) == 1
    balanced = costs["buckets by size and habit"]
    hashed = costs["hashed buckets"]
    assert (
        2 * balanced.unchanged_rows
        < hashed.unchanged_rows
        <= costs["dates"].unchanged_rows
    )
