"""Drift repair replaces exactly the days on which a table differs from its source."""

from nightload.plans.drift import (
    find_drifted_days,
    repair_drift,
    resent_days_table_name,
)
from nightload.sources.layouts import Layout
from tests.support import assert_rows, list_data_files, make_df

TICKETS_SCHEMA = "service_id STRING, id INT, day DATE, note STRING"


def test_repair_resends_and_replaces_only_drifted_days(spark, landing, store):
    in_sync_rows = [
        ("a", 1, "2020-01-01", None),
        ("b", 1, "2020-02-01", "another shop"),
    ]
    unchanged_row = ("a", 2, "2020-02-01", "same")
    stale_rows = [("a", 3, "2020-02-01", None), ("a", 4, "2020-03-01", "deleted")]
    stale_rows += [("a", 5, "2020-04-01", "moved"), *[(None, 7, None, "doubled")] * 2]
    resent_rows = [("a", 3, "2020-02-01", ""), ("a", 5, "2020-05-01", "moved")]
    resent_rows += [
        ("a", 6, "2020-02-01", "late"),
        (None, 7, None, "doubled"),
        unchanged_row,
    ]
    store.create(
        "t",
        make_df(spark, TICKETS_SCHEMA, *in_sync_rows, unchanged_row, *stale_rows),
        Layout(("day",)),
    )
    files_before = list_data_files(store.location("t"))
    source_df = make_df(spark, TICKETS_SCHEMA, *in_sync_rows, *resent_rows)

    assert_rows(
        repair_drift(source_df, landing, store, "t", ["id"], "day"),
        ("a", "2020-02-01", 1, 0, 1),
        ("a", "2020-03-01", 0, 1, 0),
        ("a", "2020-04-01", 0, 0, 1),
        ("a", "2020-05-01", 0, 0, 1),
        (None, None, 0, 1, 0),
    )
    assert_rows(landing.read(resent_days_table_name("t")), *resent_rows)
    assert_rows(store.read("t"), *in_sync_rows, *resent_rows)
    assert [
        file[:14] for file in files_before & list_data_files(store.location("t"))
    ] == ["day=2020-01-01"]
    assert_rows(find_drifted_days(source_df, store.read("t"), "day"))


def test_single_shop_repair_does_not_affect_other_shops(spark, landing, store):
    schema = "service_id STRING, sync_id BIGINT, id INT, day DATE"
    unaffected_rows = [("a", 8, 1, "2020-01-01"), ("b", 9, 2, "2020-01-02")]
    store.create(
        "t", make_df(spark, schema, *unaffected_rows, ("a", 8, 2, "2020-01-02"))
    )
    source_df = make_df(spark, "ID INT, DAY DATE", (1, "2020-01-01"), (3, "2020-01-02"))
    summary_df = repair_drift(
        source_df, landing, store, "t", ["id"], "day", service_id="a"
    )
    assert_rows(summary_df, ("a", "2020-01-02", 1, 1, 0))
    assert_rows(store.read("t"), *unaffected_rows, ("a", None, 3, "2020-01-02"))
