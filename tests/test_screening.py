"""Batch validation shuffles only the invalid rows, and only once."""

from nightload.operators.refresh import (
    NOT_LISTED,
    NULL_KEY,
    TableRefresh,
    get_rejected_rows,
)
from nightload.operators.runs import MISMATCH
from nightload.specs import TableSpec
from tests.support import assert_rows, make_df

CALLS_SCHEMA = "service_id STRING, sync_id BIGINT"
POLICIES_SCHEMA = (
    f"{CALLS_SCHEMA}, table_name STRING, mode STRING, run_date DATE, days INT"
)


def test_valid_keyed_rows_keep_order_and_invalid_rows_get_rejection_reason(
    spark, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    valid_rows = [(service_id, 1, key) for key in range(10) for service_id in "ba"]
    invalid_rows = [("a", 1, None), ("a", 2, 1), ("a", 3, 1), ("a", 4, 1), (None, 1, 1)]
    batch_df = make_df(spark, f"{CALLS_SCHEMA}, id INT", *valid_rows, *invalid_rows)
    policies_df = make_df(
        spark,
        POLICIES_SCHEMA,
        *((s, 1, "notes", "none", "2021-01-04", None) for s in "ab"),
    )
    outcomes = [("a", 1, "ok"), ("b", 1, "ok"), ("a", 2, "ok"), ("a", 3, MISMATCH)]
    refresh = TableRefresh(
        TableSpec("notes", key=("id",)), batch_df.limit(0), batch_df, policies_df
    )
    screened_df = refresh.screen(
        make_df(spark, f"{CALLS_SCHEMA}, outcome STRING", *outcomes)
    )
    assert [
        row[:3] for row in screened_df.collect() if row[3:] == (None, None)
    ] == valid_rows
    expected_rejections = zip(invalid_rows, [NULL_KEY, NOT_LISTED, MISMATCH])
    assert_rows(
        get_rejected_rows(screened_df),
        *((*row, reason) for row, reason in expected_rejections),
    )
