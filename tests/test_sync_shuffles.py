"""Tests that a sync avoids shuffling retained rows and matches the result of joining all rows."""

import pytest
from pyspark.sql import functions as F

from nightload.operators import joins
from nightload.operators.refresh import NOT_LISTED, OUTSIDE_RANGE, TableRefresh
from nightload.plans.sync import run_sync
from nightload.sources import store as stores
from nightload.sources.scratch import Scratch
from nightload.specs import POS_ITEMS
from tests.support import assert_rows, to_multiset, make_df, land, seed_services

ITEMS_SCHEMA = "service_id STRING, sync_id BIGINT, sale_date DATE, quantity INT"
SHOPS = [f"shop-{number}" for number in range(40)]
DAYS = [None, "2020-06-01", "2021-01-01", "2021-01-03", "2021-01-04"]


def test_bloom_filter_matches_all_keys_across_integer_types(spark):
    df = make_df(spark, "n INT", *zip([None, *range(500)]))
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        df, [F.col("n")], make_df(spark, "n BIGINT", (None,), (7,), (7,))
    )
    assert_rows(candidates_df, (None,), (7,))
    assert to_multiset(candidates_df) + to_multiset(unmatched_df) == to_multiset(df)


def test_retained_rows_preserve_partitioning_and_order(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    existing_df = make_df(
        spark, ITEMS_SCHEMA, *((shop, None, day, 1) for shop in SHOPS for day in DAYS)
    )
    policy_schema = "service_id STRING, sync_id BIGINT, table_name STRING, mode STRING, run_date DATE"
    policies_df = make_df(
        spark,
        f"{policy_schema}, days INT",
        ("shop-3", 1, "pos_items", "full", DAYS[4], 0),
    )
    result = TableRefresh(
        POS_ITEMS, existing_df, existing_df.limit(0), policies_df
    ).apply(Scratch(spark))
    unshuffled_df, shuffled_df = result.divided(existing_df, existing_df.limit(0))
    assert unshuffled_df.rdd.glom().collect() == [
        existing_df.filter("service_id <> 'shop-3'").collect()
    ]
    assert_rows(shuffled_df)


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_saturated_bloom_filter_does_not_change_results(
    spark, landing, store, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    monkeypatch.setattr(stores, "MIN_COMPACT_BYTES", 0)
    expected_rows = [(shop, None, day, 1) for shop in SHOPS for day in DAYS] * 2
    seed_services(store, *({"service_id": shop} for shop in SHOPS))
    store.create(
        "pos_items", make_df(spark, ITEMS_SCHEMA, *expected_rows), POS_ITEMS.layout
    )
    partitions = store.partitions_of("pos_items", store.read("pos_items"))
    assert store.compact_folders("pos_items") == partitions

    days_by_policy = {"-1": DAYS, "5": DAYS[2:], "1": DAYS[3:], "": [], None: []}
    runs, batch_rows, rejected_rows = [], [], []
    for sync_id, shop in enumerate(SHOPS * 2):
        policy = list(days_by_policy)[sync_id % 7 % 5]
        runs.append((sync_id, shop, {} if policy is None else {"pos_items": policy}))
        expected_rows = [
            row
            for row in expected_rows
            if row[0] != shop or row[2] not in days_by_policy[policy]
        ]
        for row in [(shop, sync_id, day, 2**40) for day in DAYS] * 2:
            batch_rows.append(row)
            if policy == "" or row[2] in days_by_policy[policy]:
                expected_rows.append(row)
            else:
                rejected_rows.append((*row, OUTSIDE_RANGE if policy else NOT_LISTED))
    widened_schema = ITEMS_SCHEMA.replace("quantity INT", "quantity BIGINT")
    land(landing, runs, pos_items=make_df(spark, widened_schema, *batch_rows))
    run_sync(landing, store, [POS_ITEMS])
    assert_rows(store.read("pos_items"), *expected_rows)
    assert_rows(store.read("pos_items_quarantine"), *rejected_rows)


def test_rows_outside_refresh_scope_are_retained_with_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    existing_df = make_df(
        spark,
        ITEMS_SCHEMA,
        *((shop, None, day, 1) for shop in SHOPS for day in DAYS[1:]),
    )
    recent_df, old_df = (
        existing_df.filter(f"sale_date {op} '2021-01-01'") for op in (">=", "<")
    )
    policy_schema = "service_id STRING, sync_id BIGINT, table_name STRING, mode STRING, run_date DATE"
    policy_rows = ((shop, 1, "pos_items", "window", DAYS[4], 1) for shop in SHOPS)
    policies_df = make_df(spark, f"{policy_schema}, days INT", *policy_rows)
    refresh = TableRefresh(POS_ITEMS, existing_df, existing_df.limit(0), policies_df)
    result = refresh.apply(Scratch(spark), in_reach=recent_df)
    unshuffled_df, shuffled_df = result.divided(
        existing_df, existing_df.limit(0), beyond_reach=old_df
    )
    assert to_multiset(unshuffled_df) + to_multiset(shuffled_df) == to_multiset(
        existing_df.filter("sale_date < '2021-01-03'")
    )
