"""Compare sketch estimates with exact counts and evaluate models on holdout data."""

import math
from datetime import date, timedelta

import pytest

from nightload.queries import estimates
from nightload.reports import forecast, late_edits, profiles
from tests.support import assert_rows, connect_duckdb, make_df, table


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_key_estimates_are_close_to_exact_counts(spark, data_dir):
    day_key = "service_id, sale_date"
    keys = {
        "day": day_key,
        "check": f"{day_key}, check_no",
        "item": f"{day_key}, check_no, item_no",
    }
    keys["row"] = "* EXCLUDE (sync_id)"
    profile = estimates.approx_key_profile(spark, data_dir).collect()
    assert [row.candidate for row in profile] == list(keys)
    for row in profile:
        sql = f"""WITH t AS (SELECT {keys[row.candidate]} FROM pos_items WHERE sync_id IS NULL)
            SELECT count(*), (SELECT count(*) FROM t WHERE COLUMNS(*) IS NOT NULL),
                   (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) FROM t"""
        row_count, non_null_count, distinct_count = (
            connect_duckdb(data_dir).execute(sql).fetchone()
        )
        assert (row.row_count, row.null_rows) == (row_count, row_count - non_null_count)
        assert is_close(row.approx_distinct, distinct_count)


def test_key_profile_distinguishes_nulls_by_column(spark):
    df = make_df(
        spark, "a INT, b INT", (1, None), (None, 1), (None, None), (1, 1), (1, 1)
    )
    assert_rows(
        profiles.profile_candidate_keys(df, {"both": ["a", "b"]}), ("both", 5, 3, 4)
    )
    assert_rows(
        profiles.profile_candidate_keys(df.filter("a > 1"), {"a": ["a"]}),
        ("a", 0, 0, 0),
    )


def test_customer_estimates_are_close_to_exact_counts(spark, data_dir):
    sql = """SELECT group_name, period, count(*), count(DISTINCT customer_id) FROM (
        SELECT coalesce(nullif(trim(group_name, ' '), ''), 'ungrouped') AS group_name, customer_id,
               unnest([strftime(sale_date, '%Y-%m'), strftime(sale_date, '%Y'), 'all']) AS period
        FROM ticket_headers LEFT JOIN services USING (service_id)
        WHERE sale_date IS NOT NULL AND customer_id NOT IN (0, 1)) GROUP BY ALL"""
    exact_counts = {
        row[:2]: row[2:] for row in connect_duckdb(data_dir).execute(sql).fetchall()
    }
    rollup = estimates.approx_customer_rollup(spark, data_dir).collect()
    assert sorted(row[:2] for row in rollup) == sorted(exact_counts)
    for group, period, ticket_count, customer_count in rollup:
        assert ticket_count == exact_counts[group, period][0]
        assert is_close(customer_count, exact_counts[group, period][1])


def test_forecast_outperforms_shop_mean_baseline_on_holdout_days(spark, data_dir):
    sql = """SELECT service_id, avg(amount) FROM (
        SELECT service_id, sale_date, coalesce(sum(amount), 0) AS amount
        FROM pos_items JOIN services USING (service_id)
        WHERE sync_id IS NULL AND sale_date < sync_date - 5 GROUP BY ALL) GROUP BY ALL"""
    shop_means = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    predictions = estimates.daily_sales_forecast(spark, data_dir).collect()
    model_error = sum(
        abs(float(row.actual_amount) - row.predicted_amount) for row in predictions
    )
    baseline_error = sum(
        abs(float(row.actual_amount) - shop_means[row.service_id])
        for row in predictions
    )
    assert 0 < model_error <= 0.8 * baseline_error


def test_forecast_learns_weekly_seasonality_and_handles_edge_case_shops(spark):
    monday = date(2020, 11, 2)
    history = [
        ("busy", monday + timedelta(n), 400 if n % 7 == 5 else 100) for n in range(56)
    ]
    history += [("new", monday, 50), ("idle", monday, 0), ("refunds", monday, -30)]
    schema = "service_id STRING, sale_date DATE, actual_amount DECIMAL(28,2)"
    model = forecast.fit_revenue_model(make_df(spark, schema, *history))

    shops = ["busy", "new", "idle", "refunds", "unknown"]
    saturday_df = make_df(
        spark, schema, *((shop, "2021-01-02", 10**9) for shop in shops)
    )
    predictions_df = forecast.predict_revenue(model, saturday_df).select(
        "service_id", "predicted_amount"
    )
    amounts = dict(predictions_df.collect())
    assert amounts["busy"] == pytest.approx(400, rel=0.1)
    assert amounts["new"] == pytest.approx(200, rel=0.2)
    assert amounts["idle"] == 0
    assert -math.inf < amounts["refunds"] < 0
    assert "unknown" not in amounts


def test_risk_model_outperforms_base_rate_on_holdout_documents(spark, data_dir):
    sql = """SELECT ticket_id, created_at::DATE,
                    (modified_at::DATE - created_at::DATE > 5) IS TRUE
             FROM ticket_headers WHERE created_at IS NOT NULL"""
    tickets = connect_duckdb(data_dir).execute(sql).fetchall()
    train_labels = [is_late for _, day, is_late in tickets if day < date(2020, 7, 1)]
    holdout = {
        ticket_id: (day, is_late)
        for ticket_id, day, is_late in tickets
        if day >= date(2020, 7, 1)
    }

    scored_rows = estimates.late_edit_risk(spark, data_dir).collect()
    assert sorted(row[:2] for row in scored_rows) == sorted(
        (t, is_late) for t, (_, is_late) in holdout.items()
    )
    mature_rows = [
        row for row in scored_rows if holdout[row.ticket_id][0] < date(2020, 12, 1)
    ]

    def log_loss(get_risk):
        return -sum(
            math.log(get_risk(r) if r.edited_late else 1 - get_risk(r))
            for r in mature_rows
        )

    base_rate = sum(train_labels) / len(train_labels)
    assert log_loss(lambda row: row.risk) <= 0.95 * log_loss(lambda _: base_rate)


@pytest.mark.parametrize("history", [0, 50])
def test_risk_model_scores_all_documents_without_positive_training_labels(
    spark, tmp_path, history
):
    def make_labeled_tickets(*overrides):
        rows = (
            {"created_at": "2020-01-01T10:00:00"} | override for override in overrides
        )
        return late_edits.label_late_edits(table(spark, "ticket_headers", *rows))

    model_path = str(tmp_path / "model")
    late_edits.fit_risk(
        make_labeled_tickets(*[{"doc_type": "V", "net_amount": 10}] * history),
        model_path,
    )
    unseen_df = make_labeled_tickets(
        {}, {"doc_type": "?", "payment_method": "🌶", "net_amount": -(10**15)}
    )
    risks = [row.risk for row in late_edits.score_risk(unseen_df, model_path).collect()]
    assert len(risks) == 2
    assert all(0 < risk < 1 for risk in risks)
