"""A table with multiple date columns is matched to its runs' refresh ranges in a single join."""

from nightload.operators.refresh import TableRefresh
from nightload.sources.scratch import Scratch
from nightload.specs import TableSpec
from tests.support import assert_rows, make_df

CALLS_SCHEMA = "service_id STRING, sync_id BIGINT"
ROW_SCHEMA = f"{CALLS_SCHEMA}, made DATE, edited DATE"
POLICIES_SCHEMA = (
    f"{CALLS_SCHEMA}, table_name STRING, mode STRING, run_date DATE, days INT"
)


def test_refresh_with_two_date_columns_uses_single_join(spark):
    old, new = "2020-06-01", "2021-01-03"
    retained_rows = [
        ("a", None, old, None),
        ("a", None, None, None),
        ("c", None, new, new),
    ]
    purged_rows = [
        ("a", None, old, new),
        ("a", None, new, old),
        ("b", None, None, None),
    ]
    batch_df = make_df(spark, ROW_SCHEMA, ("a", 1, new, None), ("a", 2, new, None))
    window_policies = (
        ("a", sync_id, "notes", "window", "2021-01-04", 1) for sync_id in (1, 2)
    )
    policies_df = make_df(
        spark,
        POLICIES_SCHEMA,
        *window_policies,
        ("b", 3, "notes", "full", "2021-01-04", None),
    )
    spec = TableSpec("notes", ("made", "edited"))
    stored_df = make_df(spark, ROW_SCHEMA, *retained_rows, *purged_rows)
    result_df = (
        TableRefresh(spec, stored_df, batch_df, policies_df, screened=True)
        .apply(Scratch(spark))
        .rows
    )
    assert_rows(result_df, *retained_rows, ("a", 2, new, None))
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    )
