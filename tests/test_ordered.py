"""Row numbering and sliding windows match a plain sort, with and without a hot key."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from nightload.operators.ordered import KeyWindows, assign_consecutive_ids, has_hot_key
from nightload.plans.tables import append_with_ids
from nightload.queries import monitoring_sql, reports_sql
from nightload.reports.histories import price_history
from nightload.reports.monitoring import detect_volume_anomalies
from nightload.sources.dataset import Dataset
from tests.support import assert_matches_sql, assert_rows, to_multiset, make_df


@pytest.fixture(autouse=True)
def many_partitions(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_ids_are_consecutive_across_range_partitions(spark):
    df = spark.range(5000, numPartitions=7)
    numbered_df = assign_consecutive_ids(df, [F.desc("id")], "n", start=10)
    assert to_multiset(numbered_df) == Counter((4999 - i, 10 + i) for i in range(5000))


def test_ids_start_at_one_after_empty_load_and_continue_across_appends(spark, store):
    for values in ([], ["b", None, "b"], ["a"]):
        df = make_df(spark, "v STRING", *((value,) for value in values))
        append_with_ids(store, "t", df, ["v"], "id")
    assert_rows(store.read("t"), (None, 1), ("b", 2), ("b", 3), ("a", 4))


def test_has_hot_key_detects_only_heavy_skew(spark):
    df = spark.range(90_000)
    assert not has_hot_key(df, ["id"], excess_rows=100)
    assert has_hot_key(df.selectExpr("least(id, 60000) AS id"), ["id"], excess_rows=100)


@pytest.mark.parametrize("block_rows", [2, 16, 10_000])
def test_windows_span_blocks_but_not_keys(spark, block_rows):
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b", None]), n) for n in range(200)]
    df = make_df(spark, "key STRING, n INT", *rows)
    windows = KeyWindows(df, ["key"], block_rows)
    assert windows.split == (block_rows < 10_000)

    windowed_df = windows.slide(
        df,
        ["n"],
        3,
        lambda w: {"back": F.lag("n", 3).over(w), "ahead": F.lead("n").over(w)},
    )
    expected = []
    for key, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        values = [n for _, n in group]
        lag_lead_rows = zip(values, [None] * 3 + values, [*values[1:], None])
        expected += [
            (key, *row, row_num) for row_num, row in enumerate(lag_lead_rows, start=1)
        ]
    assert_rows(windows.number(windowed_df, ["n"], "place"), *expected)


def test_reports_match_reference_sql_when_keys_are_split(spark, data_dir, monkeypatch):
    monkeypatch.setattr("nightload.operators.ordered.has_hot_key", lambda *_: True)
    dataset = Dataset(spark, data_dir)
    prices_df = price_history(dataset.read("articles"), block_rows=5)
    assert_matches_sql(prices_df, reports_sql.PRICE_HISTORY, data_dir)
    alerts_df = detect_volume_anomalies(dataset.read("load_history"), block_rows=10)
    assert_matches_sql(alerts_df, monitoring_sql.VOLUME_ALERTS, data_dir)
