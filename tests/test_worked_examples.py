"""Hand-computed boundary, tie and null cases for lookups, integrity checks and reports."""

from datetime import date, timedelta

from nightload.functions.workdays import ALL_DATES
from nightload.operators import codes, integrity
from nightload.operators.runs import label_arrivals
from nightload.reports import monitoring, profiles, sales
from tests.support import assert_rows, make_df, items, make_service_df, table

RUNS_SCHEMA = """service_id STRING, sync_id BIGINT, synced_at_utc TIMESTAMP_NTZ, run_date DATE,
          last_sync_id BIGINT"""


def make_tickets_with_edit_lags(spark, *lag_days: int | None):
    """Build tickets sold and created on one date, each edited after its lag (None for never)."""
    sale_date = date(2024, 1, 1)
    edit_timestamps = (
        lag and f"{sale_date + timedelta(lag)}T23:59:59" for lag in lag_days
    )
    rows = (
        (sale_date, f"{sale_date}T00:00:00", modified_at)
        for modified_at in edit_timestamps
    )
    return make_service_df(
        spark, "ticket_headers", "sale_date created_at modified_at", *rows
    )


def test_row_is_in_window_when_either_timestamp_is_in_range(spark):
    cases = {
        ("2024-01-04T23:59:59", None): "late",
        ("2024-01-05T00:00:00", "2024-02-01T00:00:00"): "in_window",
        ("2020-01-01T00:00:00", "2024-01-10T23:59:59"): "in_window",
        ("2020-01-01T00:00:00", "2024-01-11T00:00:00"): "future",
        (None, None): "undated",
    }
    rows = [(1, arrival, *timestamps) for timestamps, arrival in cases.items()] + [
        (2, "no_run", None, None)
    ]
    batch_df = make_service_df(
        spark, "articles", "sync_id remark created_at modified_at", *rows
    )
    runs_df = make_df(
        spark,
        RUNS_SCHEMA,
        ("a", 1, None, "2024-01-10", None),
        ("b", 2, None, "2024-01-10", None),
    )
    labelled_df = label_arrivals(batch_df, runs_df, ["created_at", "modified_at"])
    assert_rows(
        labelled_df.select("remark", "arrival"), *((row[1], row[1]) for row in rows)
    )


def test_ambiguous_code_resolves_to_lowest_article_id_and_blank_code_to_null(spark):
    keys = [(7, "CAFÉ"), (7, "cafe "), (5, "Cafe"), (None, "cafe"), (9, " ")]
    lines = [(7, "café  "), (8, "cafe"), (7, " cafe"), (9, " "), (9, None)]
    resolved_df = codes.resolve_article_codes(
        make_df(spark, "article_id BIGINT, article_code STRING", *lines).selectExpr(
            "*", "'a' service_id"
        ),
        make_service_df(spark, "article_keys", "article_id key_code", *keys),
    )
    assert_rows(
        resolved_df.select(
            "article_code", "matched_articles", "resolved_article_id", "agrees"
        ),
        *[("café  ", 2, 5, True), ("cafe", 2, 5, False)],
        *((code, 0, None, False) for code in (" cafe", " ", None)),
    )


def test_unmapped_codes_are_counted_per_spelling_and_sales_use_first_label(spark):
    mappings = [
        (2, "category", "te", "Late"),
        (1, "CATEGORY ", "TÉ", "Tea"),
        (3, "unit", "pan", "Pan"),
    ]
    code_map_df = make_service_df(
        spark, "code_map", "map_id kind code label1", *mappings
    )
    sales_rows = [
        ("té", 1, 2, 5),
        ("TE ", 1, -1, None),
        ("pan", None, None, 3),
        ("pan", 2, 1, 3),
    ]
    sales_rows += [("Pan", 3, 1, 1), (" ", 3, 1, 1), (None, 4, 1, 1)]
    items_df = make_service_df(
        spark, "pos_items", "category check_no quantity amount", *sales_rows
    )
    unmapped_df = codes.find_unmapped_codes(
        {"category": (items_df, "category")}, code_map_df
    )
    assert_rows(unmapped_df, ("category", "pan", 2, 1), ("category", "Pan", 1, 1))
    assert_rows(
        sales.daily_sales(items_df, code_map_df).drop("service_id", "sale_date"),
        *[("Tea", 2, 1, "5.00", 1), ("unmapped", 5, 4, "9.00", 3)],
    )


def test_null_foreign_key_is_orphan_even_with_null_parent_key(spark):
    child_df, parent_df = (
        make_df(spark, "id INT", *zip(ids)) for ids in ([1, 2, 2, None], [1, 1, None])
    )
    assert_rows(integrity.find_orphans(child_df, parent_df, ["id"]), (2, 2), (None, 1))


def test_reconciliation_flags_one_cent_mismatch_and_prioritizes_missing_lines(spark):
    headers = [(1, "3.00"), (2, "3.01"), (3, None), (4, None), (5, "0")]
    lines = [(1, 1), (1, 2), (1, None), (2, 3), (3, 1), (5, None), (9, 1)]
    unreconciled_df = integrity.find_unreconciled_tickets(
        make_service_df(spark, "ticket_headers", "ticket_id net_amount", *headers),
        make_service_df(spark, "ticket_lines", "ticket_id net_amount", *lines),
    )
    assert_rows(
        unreconciled_df.select("ticket_id", "problem", "line_count", "lines_amount"),
        *[
            (2, "mismatch", 1, "3.00"),
            (3, "no_amount", 1, "1.00"),
            (4, "no_lines", 0, "0.00"),
        ],
    )


def test_rollup_excludes_cancelled_and_undated_tickets_and_counts_distinct_shops(spark):
    rows = [
        ("a", "2024-01-31", None, 1),
        ("a", "2024-02-01", "N", 2),
        ("b", "2024-01-01", "P", None),
    ]
    rows += [("a", "2024-01-02", "C", 50), ("a", None, "N", 50)]
    rollup_df = sales.monthly_rollup(
        make_service_df(
            spark, "ticket_headers", "service_id sale_date doc_status net_amount", *rows
        ),
        make_service_df(spark, "services", "group_name", ("north",)),
        table(spark, "stores"),
    )
    assert_rows(
        rollup_df.filter("grain <> 'service'").drop("service_id"),
        ("total", None, None, 3, "3.00", 2),
        ("month", "2024-01-01", None, 2, "1.00", 2),
        ("month", "2024-02-01", None, 1, "2.00", 1),
        ("group", "2024-01-01", "north", 1, "1.00", 1),
        ("group", "2024-01-01", "ungrouped", 1, "0.00", 1),
        ("group", "2024-02-01", "north", 1, "2.00", 1),
    )


def test_best_sellers_breaks_ties_by_id_and_uses_latest_name(spark):
    lines = [
        (1, 8, 5),
        (1, 7, 2),
        (1, 7, 3),
        (1, 9, 4),
        (2, 9, 90),
        (1, None, 90),
        (3, 9, 90),
    ]
    article_versions = [
        (7, "older", "2020-01-01T00:00:00"),
        (7, "newer", "2021-01-01T00:00:00"),
        (7, "z", None),
    ]
    best_sellers_df = sales.best_sellers(
        make_service_df(
            spark, "ticket_lines", "ticket_id article_id net_amount", *lines
        ),
        make_service_df(
            spark, "ticket_headers", "ticket_id doc_status", (1, None), (2, "C")
        ),
        make_service_df(
            spark, "articles", "article_id article_name modified_at", *article_versions
        ),
        places=2,
    )
    assert_rows(
        best_sellers_df.select("sales_rank", "article_id", "article_name"),
        (1, 7, "newer"),
        (2, 8, None),
    )


def test_monday_sync_compares_friday_with_thursday_in_any_year(spark):
    sales_rows = [
        ("a", "2024-01-18", 4),
        ("a", "2024-01-19", 6),
        ("a", "2024-01-21", 90),
    ]
    sync_dates = [("a", "2024-01-22"), ("b", "2024-01-22"), ("c", None)]
    comparison_df = sales.compare_working_days(
        make_service_df(spark, "pos_items", "service_id sale_date amount", *sales_rows),
        make_service_df(spark, "services", "service_id sync_date", *sync_dates),
        ALL_DATES,
    )
    assert_rows(
        comparison_df,
        ("a", "2024-01-19", "2024-01-18", "6.00", "4.00", 1.5),
        ("b", "2024-01-19", "2024-01-18", "0.00", "0.00", None),
        ("c", None, None, None, None, None),
    )


def test_service_is_stalled_once_lag_reaches_look_back(spark):
    sync_times = {
        "a": "2024-01-06T00:00:00",
        "b": "2024-01-01T00:00:01",
        "c": "2024-01-01T00:00:00",
    }
    runs_df = make_df(
        spark,
        RUNS_SCHEMA,
        *((s, i, ts, ts[:10], 0) for i, (s, ts) in enumerate(sync_times.items())),
    )
    batch_df = items(
        spark, ("a", 0, None), ("b", 1, None), ("b", 1, None), ("b", 2, None)
    )
    backlog_df = monitoring.summarize_backlog(
        make_df(spark, "service_id STRING", *zip("abcd")), runs_df, [batch_df]
    )
    assert_rows(
        backlog_df.drop("last_run_utc"),
        *[
            ("a", 0, 0, 0, "current"),
            ("b", 119, 1, 2, "behind"),
            ("c", 120, 1, 0, "stalled"),
        ],
        ("d", None, 0, 0, "never"),
    )


def test_files_match_listed_tables_case_insensitively_within_same_service(spark):
    files = [
        "landing/a/1/SALES-1.csv",
        "landing/b/1/tags-2.csv",
        "landing/a/1/tags.csv",
    ]
    unmatched_df = monitoring.find_unmatched_run_files(
        make_service_df(spark, "sync_runs", "sync_id", (1,)),
        make_service_df(
            spark,
            "run_tables",
            "sync_id table_name",
            (1, " Sales"),
            (1, "tags"),
            (2, "tags"),
        ),
        make_service_df(spark, "load_history", "file_name", *zip(files)),
    )
    assert_rows(
        unmatched_df, ("a", 1, "tags", "not_loaded"), ("b", 1, "tags", "not_listed")
    )


def test_edit_lag_quantiles_use_nearest_rank(spark):
    quantiles_df = profiles.compute_edit_lag_quantiles(
        make_tickets_with_edit_lags(spark, *[None] * 5, 1, 5, 5, 6, 30), "service_id"
    )
    assert_rows(quantiles_df, ("a", 10, 2, 0, 6, 30))


def test_look_back_estimate_ignores_unedited_tickets(spark):
    runs_df = make_df(
        spark,
        RUNS_SCHEMA,
        *((s, 1, None, f"2024-01-0{d}", None) for s in "ab" for d in (1, 9)),
    )
    services_df = make_service_df(spark, "services", "service_id", *zip("abc"))
    estimates_df = monitoring.estimate_required_look_backs(
        services_df, runs_df, make_tickets_with_edit_lags(spark, *[None] * 300, 6, 20)
    )
    assert_rows(
        estimates_df.drop("num_days"),
        ("a", 8, 20, 20),
        ("b", 8, None, 8),
        ("c", None, None, 5),
    )


def test_out_of_order_rows_are_flagged_per_file(spark, tmp_path):
    for values in ([None, 2, 2, 1, 3], [0, None]):
        make_df(spark, "n INT", *zip(values)).write.parquet(
            str(tmp_path), mode="append"
        )
    flagged_df = profiles.with_order_flag(spark.read.parquet(str(tmp_path)), ["n"])
    assert_rows(flagged_df.filter("out_of_order").select("n"), (1,), (None,))
