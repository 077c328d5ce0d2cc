"""Tests for reports and monitoring checks on small datasets with hand-calculated results."""

from datetime import date, timedelta

from nightload.operators import codes, integrity
from nightload.reports import histories, monitoring, sales
from tests.support import assert_rows, make_df, make_service_df

CALENDAR_RANGE = (date(2020, 1, 1), date(2030, 12, 31))


def test_closing_balances_carry_forward_through_months_without_movement(spark):
    movements = [
        (2023, 11, 5),
        (2023, 11, 5),
        (2024, 2, -3),
        (2024, 3, None),
        (2024, 13, 99),
    ]
    balances_df = make_service_df(
        spark, "period_balances", "period_year period_month amount", *movements
    )
    closing_df = histories.closing_balances(balances_df, CALENDAR_RANGE)
    assert_rows(
        closing_df.select("period_month", "movement", "closing_balance"),
        (11, "10.00", "10.00"),
        (12, "0.00", "10.00"),
        (1, "0.00", "10.00"),
        (2, "-3.00", "7.00"),
        (3, "0.00", "7.00"),
    )


def test_price_history_adds_version_only_on_price_change(spark):
    versions = [
        (None, 1, None),
        (1, 2, None),
        (1, 3, 9),
        (2, 3, 5),
        (3, 4, 5),
        (4, 5, None),
    ]
    rows = (
        (1, sync_id, f"2021-01-0{day}T00:00:00", price)
        for sync_id, day, price in versions
    )
    articles_df = make_service_df(
        spark, "articles", "article_id sync_id modified_at list_price", *rows
    )
    history_df = histories.price_history(articles_df)
    assert_rows(
        history_df.selectExpr(
            "version_no", "list_price", "day(valid_from)", "day(valid_to)"
        ),
        *[(1, None, 1, 3), (2, "5.00", 3, 5), (3, None, 5, None)],
    )


def test_age_band_bounds_are_inclusive(spark):
    today = date(2021, 1, 4)
    sale_dates = [today - timedelta(age) for age in (-1, 0, 30, 31, 60, 61, 90, 91)]
    unpaid_rows = (("P", day, 1) for day in [*sale_dates, None])
    tickets_df = make_service_df(
        spark, "ticket_headers", "doc_status sale_date tax_amount", *unpaid_rows
    )
    aging_df = sales.receivables_aging(
        tickets_df, make_service_df(spark, "services", "sync_date", (today,))
    )
    assert_rows(
        aging_df.select("age_band", "open_amount"),
        *((band, "1.00") for band in ("undated", "future", "91+")),
        *((band, "2.00") for band in ("0-30", "31-60", "61-90")),
    )


def test_period_totals_use_december_as_last_month_in_january(spark):
    sale_dates = [
        "2019-12-31",
        "2020-01-01",
        "2020-12-31",
        "2021-01-05",
        "2021-01-06",
        None,
    ]
    sales_rows = [(day, 10**n, None) for n, day in enumerate(sale_dates)] + [
        ("2021-01-01", 7, "C")
    ]
    tickets_df = make_service_df(
        spark, "ticket_headers", "sale_date net_amount doc_status", *sales_rows
    )
    totals_df = sales.period_totals(
        tickets_df, make_service_df(spark, "services", "sync_date", ("2021-01-04",))
    )
    assert_rows(
        totals_df, ("a", "2021-01-05", "1000.00", "100.00", "1000.00", "110.00")
    )


def test_long_lookback_window_backfills_earlier_coverage_gap(spark):
    runs = [(1, "full", None), (10, "window", 5), (14, "none", None), (16, "window", 1)]
    runs += [(20, "window", 7), (30, "none", None)]
    rows = (("a", date(2021, 1, day), mode, days) for day, mode, days in runs)
    policies_df = make_df(
        spark, "service_id STRING, run_date DATE, mode STRING, days INT", *rows
    )
    gaps_df = monitoring.find_coverage_gaps(policies_df)
    assert_rows(
        gaps_df.selectExpr("day(gap_start)", "gap_days"), (2, 3), (11, 2), (21, 9)
    )


def test_days_without_sales_include_only_business_days_up_to_sync_date(spark):
    sales_rows = [
        ("2020-12-31",),
        ("2021-01-02",),
        ("2021-01-20",),
        ("2005-01-01",),
        (None,),
    ]
    missing_days_df = monitoring.find_days_without_sales(
        make_service_df(spark, "pos_items", "sale_date", *sales_rows),
        make_service_df(spark, "services", "sync_date", ("2021-01-04",)),
        CALENDAR_RANGE,
    )
    assert_rows(
        missing_days_df,
        ("a", "2021-01-01", "2020-12-31"),
        ("a", "2021-01-04", "2021-01-02"),
    )


def test_refresh_windows_are_compared_as_multisets(spark):
    def make_pos_items_df(sync_id, *amounts):
        rows = ((sync_id, "2021-01-04", amount) for amount in amounts)
        return make_service_df(spark, "pos_items", "sync_id sale_date amount", *rows)

    schema = "service_id STRING, sync_id BIGINT, run_date DATE, days INT"
    window_df = make_df(spark, schema, ("a", 1, "2021-01-04", 5))
    changes_df = monitoring.diff_refresh_windows(
        make_pos_items_df(None, 5, 5, 5, None),
        make_pos_items_df(1, 5, None, 2),
        window_df,
    )
    assert_rows(changes_df, ("a", "2021-01-04", 2, 1, 2, "-8.00"))


def test_volume_anomalies_are_flagged_only_beyond_factor_of_four_from_median(spark):
    sizes = [1, 100, 100, 100, 100, 100, 9000, 25, 400, 24, 401]
    files = [
        (f"landing/a/{sync_id}/T-1.csv", size) for sync_id, size in enumerate(sizes)
    ]
    reloads = [(files[9][0], 20), (files[7][0], None)]
    history_df = make_df(
        spark, "file_name STRING, bytes_loaded BIGINT", *files, *reloads
    )
    alerts_df = monitoring.detect_volume_anomalies(history_df)
    assert_rows(
        alerts_df, ("a", "t", 9, 24, 100, "low"), ("a", "t", 10, 401, 100, "high")
    )


def test_code_lookup_uses_lowest_map_id_even_with_null_labels(spark):
    mappings = [(2, "payment", "debito", "Card"), (1, "PAYMENT ", "Débito", None)]
    code_map_df = make_service_df(
        spark, "code_map", "map_id kind code label1", *mappings
    )
    payments_df = make_df(spark, "method STRING", ("DEBITO ",), (" debito",), (None,))
    labelled_df = codes.with_labels(payments_df, "method", code_map_df, "payment")
    assert_rows(
        labelled_df.select("method", "mapped", "label1"),
        *[("DEBITO ", True, None), (" debito", False, None), (None, False, None)],
    )


def test_nulls_violate_primary_key_but_not_unique_key(spark):
    df = make_df(
        spark, "a INT, b STRING", (1, ""), (1, ""), (1, "x"), (2, None), (2, None)
    )
    duplicate_violation = (1, "", "duplicate", 2)
    assert_rows(
        integrity.find_key_violations(df, ["a", "b"]),
        duplicate_violation,
        (2, None, "null_key", 2),
    )
    assert_rows(
        integrity.find_key_violations(df, ["a", "b"], primary=False),
        duplicate_violation,
    )
