"""Range boundary tests for purges with one as-of date per service."""

import pytest

from nightload.operators import purges
from tests.support import assert_rows, make_df

TIMESTAMP_COLUMNS = ["created_at", "modified_at"]
PERIODS = [
    *[
        (2015, 12),
        (2016, 1),
        (2016, 12),
        (2017, 0),
        (2017, 1),
        (2017, 2),
        (2017, 3),
        (2018, 1),
    ],
    *[(None, 3), (2017, None)],
]


def as_of(spark, sync_date, days=None):
    return make_df(
        spark, "service_id STRING, sync_date DATE, days INT", ("a", sync_date, days)
    )


@pytest.fixture
def parents(spark):
    return make_df(
        spark,
        "service_id STRING, id BIGINT, created_at TIMESTAMP_NTZ, modified_at TIMESTAMP_NTZ",
        ("a", 1, "2017-03-23T23:59:59", None),
        ("a", 2, "2017-03-24T00:00:00", None),
        ("a", 3, "2016-01-01T00:00:00", "2017-03-29T23:59:59"),
        ("a", 3, "2017-03-29T00:00:00", None),
        ("a", 4, "2017-03-30T00:00:00", "2017-03-30T00:00:00"),
        ("a", 5, None, None),
        ("other", 1, None, "2017-03-26T12:00:00"),
    )


@pytest.fixture
def balances(spark):
    return make_df(
        spark,
        "service_id STRING, y INT, m INT",
        *(("a", *period) for period in PERIODS)
    )


def test_window_purge_includes_both_boundary_days_and_retains_null_dates(
    spark, parents
):
    window_df = as_of(spark, "2017-03-29", 5)
    retained_df = purges.purge_window(parents, window_df, TIMESTAMP_COLUMNS).select(
        "service_id", "id"
    )
    assert_rows(retained_df, ("a", 1), ("a", 4), ("a", 5), ("other", 1))
    assert_rows(
        purges.filter_to_window(parents, window_df, TIMESTAMP_COLUMNS).select("id"),
        (2,),
        (3,),
        (3,),
    )


@pytest.mark.parametrize(
    ("days", "survivors"),
    [
        (5, [1, 99, None]),
        (1, [1, 2, 2, 99, None]),
        (0, [1, 2, 2, 3, 99, None]),
        (2**31 - 1, [1, 2, 2, 3, 99, None]),
    ],
)
def test_child_purge_applies_child_window_to_parent_dates(
    spark, parents, days, survivors
):
    ids = [1, 2, 2, 3, 99, None]
    children_df = make_df(
        spark, "service_id STRING, id BIGINT", *(("a", i) for i in ids)
    )
    retained_df = purges.purge_children(
        children_df,
        parents,
        ["id"],
        as_of(spark, "2017-03-29", days),
        TIMESTAMP_COLUMNS,
    )
    assert_rows(retained_df, *(("a", i) for i in survivors))


def test_year_purge_has_no_upper_bound(spark, balances):
    retained_df = purges.purge_years(balances, as_of(spark, "2017-03-29"), "y")
    assert_rows(retained_df.select("y", "m"), (2015, 12), (None, 3))


@pytest.mark.parametrize(
    ("day", "wrap_year", "purged"),
    [
        ("2017-03-29", True, [(2017, 2), (2017, 3)]),
        ("2017-01-15", False, [(2017, 0), (2017, 1)]),
        ("2017-01-15", True, [(2016, 12), (2017, 0), (2017, 1)]),
        (None, True, []),
    ],
)
def test_month_purge_includes_previous_december_only_with_wrap_year(
    spark, balances, day, wrap_year, purged
):
    retained_df = purges.purge_months(balances, as_of(spark, day), "y", "m", wrap_year)
    assert_rows(
        retained_df.select("y", "m"),
        *(period for period in PERIODS if period not in purged)
    )
