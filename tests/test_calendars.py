"""Tests for the calendar, working days and the SQL functions for reporting dates."""

from datetime import date

import pytest

from nightload.operators import calendars
from nightload.plans import reporting_dates
from nightload.plans.setup import build_calendar
from nightload.queries.common import CALENDAR_SPAN
from tests.support import assert_rows, to_multiset, make_df, table


def test_standard_calendar_spans_eleven_years(store):
    build_calendar(store, CALENDAR_SPAN)
    days_df = store.read("days")
    months_df = store.read("months")
    assert days_df.count() == 4018
    assert (
        months_df.count()
        == months_df.filter("id = (year - 2011) * 12 + month").count()
        == 132
    )
    assert_rows(
        days_df.filter("day IN ('2011-01-01', '2018-12-31', '2021-01-03')"),
        ("2011-01-01", 2011, 1, 1, 52, 1, 6, "Enero", "Ene", "Sábado", "Sáb"),
        ("2018-12-31", 2018, 12, 31, 1, 4, 1, "Diciembre", "Dic", "Lunes", "Lun"),
        ("2021-01-03", 2021, 1, 3, 53, 1, 7, "Enero", "Ene", "Domingo", "Dom"),
    )


@pytest.mark.parametrize(
    ("end", "inclusive", "days"), [(4, False, 2), (4, True, 3), (1, True, 0)]
)
def test_date_spine_excludes_end_date_unless_inclusive(spark, end, inclusive, days):
    spine_df = calendars.date_spine(
        spark, date(2021, 1, 2), date(2021, 1, end), inclusive
    )
    assert spine_df.count() == days


def test_month_dimension_excludes_invalid_periods(spark):
    periods = [(2021, 5), (2020, 12), (2020, 12), (0, 1), (2020, 0), (None, 1)]
    days_df = make_df(spark, "year INT, month INT", *periods)
    months_df = calendars.month_dimension(
        days_df.selectExpr("*", "'' month_name", "'' month_abbr")
    )
    assert_rows(months_df.select("id", "year", "month"), (1, 2020, 12), (2, 2021, 5))


def test_seeding_preserves_partial_weeks_and_is_idempotent(spark):
    partial_week = {
        "service_id": "own",
        "business_days": [{"weekday": 6, "is_business": False}, None],
    }
    services_df = table(
        spark, "services", partial_week, {"service_id": "new", "business_days": []}
    )
    seeded_df = calendars.seed_working_days(
        calendars.working_day_entries(services_df), services_df
    )
    assert_rows(
        seeded_df,
        ("own", 6, False, False),
        ("own", None, None, False),
        *(("new", weekday, weekday <= 5, True) for weekday in range(1, 8)),
    )
    assert to_multiset(
        calendars.seed_working_days(seeded_df, services_df)
    ) == to_multiset(seeded_df)


def test_relative_date_sql_function_resolves_working_days_by_tag(spark):
    services_df = table(
        spark,
        "services",
        {"service_id": "shop", "sync_date": "2017-03-28"},
        {
            "service_id": "sunday",
            "business_days": [{"weekday": 7, "is_business": True}],
        },
        {
            "service_id": "closed",
            "business_days": [{"weekday": 1, "is_business": False}],
        },
    )
    two_days_ago = "day before yesterday"
    cases = [
        ("shop", "yesterday", "2017-03-27", "2017-03-24"),
        ("shop", "Day Before Yesterday ", "2017-03-27", "2017-03-23"),
        ("shop", two_days_ago, None, "2017-03-24"),
        ("shop", "yesterday", "2011-01-04", "2011-01-03"),
        ("shop", two_days_ago, "2011-01-04", None),
        ("shop", two_days_ago, "2024-01-19", "2021-12-30"),
        ("shop", "tomorrow", "2017-03-27", None),
        ("sunday", two_days_ago, "2017-03-26", "2017-03-12"),
        ("sunday", "yesterday", None, None),
        ("closed", "yesterday", "2017-03-27", None),
        ("unknown", "yesterday", "2017-03-26", "2017-03-24"),
    ]
    reporting_dates.register_relative_dates(services_df, CALENDAR_SPAN)
    cases_df = make_df(
        spark, "service_id STRING, tag STRING, anchor DATE, expected DATE", *cases
    )
    result_df = cases_df.selectExpr(
        "* EXCEPT (expected)", "relative_date(service_id, tag, anchor)"
    )
    assert_rows(result_df, *cases)


def test_service_date_sql_function_returns_business_date(spark):
    overrides = [
        {"tag": " serviceDate", "custom_date": "2001-01-01T00:00:00"},
        {"tag": "serviceDate", "custom_date": None},
        {"tag": "SÉRVICEDATE ", "custom_date": "2002-02-02T23:00:00"},
        {"tag": "serviceDate", "custom_date": "2003-03-03T00:00:00"},
    ]
    sync_date, next_date = "2017-03-29", "2017-03-30"
    cases = [
        *(({"service_day": mode}, sync_date) for mode in ("today", "hoy", " tomorrow")),
        *(({"service_day": mode}, next_date) for mode in ("Tomorrow ", "", " ", None)),
        ({"sync_date": None}, None),
        ({"sync_date": None, "date_overrides": overrides}, "2002-02-02"),
    ]
    rows = [
        {"service_id": str(i), "sync_date": sync_date} | row
        for i, (row, _) in enumerate(cases)
    ]
    services_df = table(spark, "services", *rows)
    reporting_dates.register_service_dates(services_df)
    assert_rows(
        services_df.selectExpr("service_id", "service_date(service_id)"),
        *((str(i), expected) for i, (_, expected) in enumerate(cases)),
    )


def test_override_changes_sync_date_but_not_sync_datetime(spark):
    overrides = [{"tag": "syncDate", "custom_date": "2016-06-06T00:00:00"}]
    services_df = table(
        spark,
        "services",
        {"service_id": "a"},
        {"service_id": "b", "date_overrides": overrides},
        {"service_id": "c", "timezone": " UTC"},
        {"service_id": "d"},
    )
    load_times = ["2017-03-28T12:00:00", "2017-03-30T02:00:00", None]
    history_df = table(
        spark,
        "load_history",
        *({"file_name": "abc", "loaded_at": t} for t in load_times),
    )
    reporting_dates.register_sync_dates(services_df, history_df)
    assert_rows(
        services_df.selectExpr(
            "service_id", "sync_date(service_id)", "sync_datetime(service_id)"
        ),
        ("a", "2017-03-29", "2017-03-29 22:00:00"),
        ("b", "2016-06-06", "2017-03-29 22:00:00"),
        ("c", None, None),
        ("d", None, None),
    )
