"""Monitoring queries for the sync pipeline."""

from pyspark.sql import DataFrame, SparkSession

from nightload.operators.merges import union_by_name
from nightload.operators.refresh import TableRefresh
from nightload.operators.runs import (
    IS_ACCEPTED,
    count_landed_rows,
    get_next_runs,
    get_pending_runs,
    get_run_policies,
    validate_calls,
)
from nightload.queries.common import CALENDAR_SPAN, dated_runs
from nightload.reports import monitoring
from nightload.sources.dataset import Dataset
from nightload.sources.scratch import Scratch
from nightload.specs import REPLICATED_TABLES


def resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per date, how each service's next window refresh will change the POS table.

    Rows are compared on all data columns, so an updated row counts as one removed and one added.
    """
    data = Dataset(spark, data_dir)
    policies = get_run_policies(
        get_next_runs(get_pending_runs(dated_runs(data))), data.read("run_tables")
    )
    windows = Scratch(spark).save(
        policies.filter("table_name = 'pos_items' AND mode = 'window'")
    )
    return monitoring.diff_refresh_windows(
        data.stored("pos_items"), data.landed("pos_items"), windows
    )


def window_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the POS dates that need a backfill because no run's lookback window covered them."""
    data = Dataset(spark, data_dir)
    runs = dated_runs(data).filter("run_date IS NOT NULL")
    policies = get_run_policies(runs, data.read("run_tables"))
    return monitoring.find_coverage_gaps(policies.filter("table_name = 'pos_items'"))


def missing_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the working days on which a shop has no stored POS rows."""
    data = Dataset(spark, data_dir)
    return monitoring.find_days_without_sales(
        data.stored("pos_items"), data.read("services"), CALENDAR_SPAN
    )


def missing_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that a run listed but didn't load, or loaded but didn't list."""
    data = Dataset(spark, data_dir)
    runs = data.read("sync_runs")
    run_tables = data.read("run_tables")
    return monitoring.find_unmatched_run_files(
        runs, run_tables, data.read("load_history")
    )


def sync_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's sync health and its backlog of pending runs and rows."""
    data = Dataset(spark, data_dir)
    batches = [data.landed(table.name) for table in REPLICATED_TABLES]
    return monitoring.summarize_backlog(
        data.read("services"), dated_runs(data), batches
    )


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that are far smaller or larger than usual for their service and table."""
    return monitoring.detect_volume_anomalies(
        Dataset(spark, data_dir).read("load_history")
    )


def refusal_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows that a sync would quarantine now, per service, table and reason."""
    data = Dataset(spark, data_dir)
    scratch = Scratch(spark)
    batch_counts = count_landed_rows(
        [data.landed(table.name) for table in REPLICATED_TABLES]
    )
    calls = scratch.save(validate_calls(batch_counts, dated_runs(data)))
    policies = scratch.save(
        get_run_policies(calls.filter(IS_ACCEPTED), data.read("run_tables"))
    )
    rejected = union_by_name(
        TableRefresh(table, data.stored(table.name), data.landed(table.name), policies)
        .refused(calls)
        .selectExpr("service_id", f"'{table.name}' AS table_name", "reason")
        for table in REPLICATED_TABLES
    )
    return (
        rejected.groupBy(*rejected.columns)
        .count()
        .withColumnRenamed("count", "refused_rows")
    )


def look_back_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a lookback window for each service based on its outages and late edits."""
    data = Dataset(spark, data_dir)
    tickets = data.read("ticket_headers")
    return monitoring.estimate_required_look_backs(
        data.read("services"), dated_runs(data), tickets
    )
