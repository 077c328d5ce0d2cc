"""Edge cases for column expressions."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from nightload.functions import dates, policies, workdays
from nightload.functions.text import folded
from tests.support import assert_rows, make_df


def test_folding_ignores_case_accents_and_trailing_spaces_only(spark):
    cases = [
        ("DÉBITO  ", True),
        ("de\N{COMBINING ACUTE ACCENT}bito", True),
        (" debito", False),
        ("debito\t", False),
        ("", False),
        (None, None),
    ]
    df = make_df(spark, "text STRING, same BOOLEAN", *cases)
    assert_rows(df.select("text", folded("text") == "debito"), *cases)


def test_comments_resolve_to_first_matching_refresh_mode(spark):
    cases = [
        (" -1 ", "last year + ytd", "full", None),
        ("5", "Last Year + YTD ", "year", 5),
        ("", "LAST MÓNTH + MTD", "month", None),
        ("", " last month + mtd", "none", None),
        ("", "last month+mtd", "none", None),
        (" 5 ", None, "window", 5),
        ("0000000000007", "note", "window", 7),
        ("99999", "", "window", 99999),
        *(
            (text, "", "none", None)
            for text in ["100000", "0", "-2", "+5", "5.0", "5\n", "٥"]
        ),
        ("9" * 30, "", "none", None),
        (None, None, "none", None),
    ]
    comments_df = make_df(spark, "c1 STRING, c2 STRING, mode STRING, days INT", *cases)
    mode = policies.refresh_mode("c1", "c2")
    days = policies.window_days("c1")
    assert_rows(comments_df.select("c1", "c2", mode, days), *cases)


def test_parses_only_valid_iso_dates(spark):
    invalid = [
        "2021-02-29",
        "0000-00-00",
        "2020-1-5",
        "2020",
        "2020-01-05 10:00",
        "31/12/2020",
        "",
    ]
    cases = [
        (" 2020-02-29 ", "2020-02-29"),
        (None, None),
        *((text, None) for text in invalid),
    ]
    df = make_df(spark, "text STRING, day STRING", *cases)
    assert_rows(df.select("text", dates.parse_iso_date("text")), *cases)


def test_localized_names_are_null_for_null_date(spark):
    dates_df = make_df(spark, "day DATE", ("2017-03-29",), (None,))
    names_df = dates_df.select(*dates.localized_names("day", "es").values())
    assert_rows(names_df, ("Marzo", "Mar", "Miércoles", "Mié"), (None,) * 4)


def test_working_day_arithmetic_matches_brute_force_for_every_week_mask(spark):
    start, end = date(2020, 1, 20), date(2020, 3, 3)
    df = spark.range(128).selectExpr(
        "int(id) AS week",
        "explode(sequence(DATE '2020-01-17', DATE '2020-03-14')) AS day",
    )
    result_df = df.select(
        "week",
        "day",
        workdays.is_working_day("day", "week"),
        workdays.previous_working_day("day", "week", (start, end)),
        workdays.working_day_of_month("day", "week"),
    )
    calendar = [start + timedelta(n) for n in range((end - start).days + 1)]
    for week_mask, day, is_working, previous_day, ordinal in result_df.collect():
        working_days = {weekday for weekday in range(7) if week_mask >> weekday & 1}
        assert is_working == (day.weekday() in working_days)
        earlier_days = [d for d in calendar if d < day and d.weekday() in working_days]
        assert previous_day == max(earlier_days, default=None)
        assert ordinal == sum(
            day.replace(day=n + 1).weekday() in working_days for n in range(day.day)
        )


def test_week_mask_defaults_to_monday_to_friday_only_without_entries(spark):
    def make_entry(weekday, is_business):
        return {"weekday": weekday, "is_business": is_business}

    cases = [
        (None, 0b0011111),
        ([], 0b0011111),
        ([make_entry(1, False)], 0),
        ([make_entry(7, False), make_entry(7, True), make_entry(7, True)], 0b1000000),
        (
            [
                None,
                make_entry(None, True),
                make_entry(2, None),
                make_entry(0, True),
                make_entry(8, True),
            ],
            0,
        ),
    ]
    schema = "business_days ARRAY<STRUCT<weekday SMALLINT, is_business BOOLEAN>>, expected INT"
    weeks_df = make_df(spark, schema, *cases)
    assert weeks_df.filter(
        ~workdays.working_week_mask().eqNullSafe(F.col("expected"))
    ).isEmpty()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_arithmetic_ignores_session_time_zone(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    # The first timestamp falls in New York's daylight saving time gap.
    timestamps_df = make_df(
        spark,
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        ("2020-03-08T02:45:10.9", "2020-03-08T03:45:10"),
    )
    result_df = timestamps_df.select(
        dates.slot_start("a", 30),
        dates.seconds_between("a", "b"),
        dates.to_utc_timestamp_ntz("timestamp_seconds(86400)"),
    )
    assert_rows(result_df, ("2020-03-08 02:30:00", 3599, "1970-01-02 00:00:00"))
