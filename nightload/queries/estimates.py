"""Estimates and models for choosing keys and lookback windows."""

from pyspark.sql import DataFrame, SparkSession

from nightload.reports import forecast, late_edits, profiles
from nightload.sources.dataset import Dataset
from nightload.sources.layouts import Layout
from nightload.sources.scratch import Scratch

END_OF_TRAINING = "TIMESTAMP_NTZ '2020-07-01 00:00:00'"


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uniqueness of progressively wider candidate keys for the stored POS rows."""
    items = Dataset(spark, data_dir).stored("pos_items").drop("sync_id")
    candidate_keys = {
        "day": ["service_id", "sale_date"],
        "check": ["service_id", "sale_date", "check_no"],
        "item": ["service_id", "sale_date", "check_no", "item_no"],
        "row": items.columns,
    }
    return profiles.profile_candidate_keys(items, candidate_keys)


def approx_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per chain and period from sketches partitioned by month."""
    data = Dataset(spark, data_dir)
    warehouse = Scratch(spark).store("warehouse")
    sketches = profiles.build_customer_sketches(
        data.read("ticket_headers"), data.read("services")
    )
    warehouse.replace("customer_sketches", sketches, Layout(split_by=("sale_month",)))
    return profiles.estimate_customers_by_period(warehouse.read("customer_sketches"))


def edit_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the days between sale and last edit, per document type."""
    return profiles.compute_edit_lag_quantiles(
        Dataset(spark, data_dir).read("ticket_headers"), "doc_type"
    )


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's revenue in its lookback window with a forecast fit on earlier days."""
    data = Dataset(spark, data_dir)
    scratch = Scratch(spark)
    revenue = scratch.save(
        forecast.daily_revenue(data.stored("pos_items"), data.read("services"))
    )
    models = scratch.store("models")
    models.replace("takings", forecast.fit_revenue_model(revenue.filter("NOT recent")))
    return forecast.predict_revenue(
        models.read("takings"), revenue.filter("recent").drop("recent")
    )


def late_edit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score late-edit risk for documents created since July 2020, training on earlier ones."""
    tickets = late_edits.label_late_edits(
        Dataset(spark, data_dir).read("ticket_headers")
    )
    model_path = Scratch(spark).path("late_edit_model")
    late_edits.fit_risk(tickets.filter(f"created_at < {END_OF_TRAINING}"), model_path)
    recent = tickets.filter(f"created_at >= {END_OF_TRAINING}")
    return late_edits.score_risk(recent, model_path).select(
        "ticket_id", "edited_late", "risk"
    )
