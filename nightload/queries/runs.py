"""Queries for sync run metadata, file loads and the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.operators.file_loads import service_files, standard_loads
from nightload.operators.runs import (
    ALREADY_APPLIED,
    CALL_KEYS,
    OK,
    classify_listings,
    count_landed_rows,
    validate_calls,
)
from nightload.plans.audit import AUDIT_LOG, POST_LOAD, PRE_LOAD, append_audit
from nightload.queries.common import dated_runs
from nightload.sources.dataset import Dataset
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore
from nightload.specs import REPLICATED_TABLES

NEW_YEAR = "TIMESTAMP_NTZ '2021-01-01 00:00:00'"


def run_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's time zone, time zone source, local time and local date."""
    return dated_runs(Dataset(spark, data_dir)).select(
        "sync_id", "service_id", "zone_name", "zone_source", "local_time", "run_date"
    )


def validate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and validation outcome of each landed batch."""
    dataset = Dataset(spark, data_dir)
    batches = count_landed_rows(
        [dataset.landed(table.name) for table in REPLICATED_TABLES]
    )
    return validate_calls(batches, dated_runs(dataset)).select(
        *CALL_KEYS, "landed_rows", "outcome"
    )


def refresh_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refresh policy for each run and table."""
    return classify_listings(Dataset(spark, data_dir).read("run_tables"))


def match_service_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each service to the loaded files whose names contain its ID as a substring."""
    dataset = Dataset(spark, data_dir)
    files = service_files(dataset.read("load_history"), dataset.read("services"))
    return files.select("service_id", "file_name", "loads", "last_loaded_at")


def audit_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the audit log from the load history in two appends, split at ``NEW_YEAR``.

    A run's first and last load times are used as its pre-load and post-load call times.
    """
    return replay_audit_log(Dataset(spark, data_dir)).read(AUDIT_LOG)


def replay_audit_log(dataset: Dataset) -> TableStore:
    """Build a scratch warehouse containing the ``audit_log_append`` log and its summaries."""
    scratch = Scratch(dataset.spark)
    calls = (
        standard_loads(dataset.read("load_history").filter("loaded_at IS NOT NULL"))
        .groupBy(*CALL_KEYS)
        .agg(F.min("loaded_at").alias(PRE_LOAD), F.max("loaded_at").alias(POST_LOAD))
    )
    # Log already-applied runs as OK because they were valid at the time of the call.
    validated_calls = validate_calls(calls, dated_runs(dataset)).replace(
        ALREADY_APPLIED, OK, "outcome"
    )
    entries = scratch.save(
        validated_calls.withColumnRenamed("outcome", "message")
    ).unpivot([*CALL_KEYS, "message"], [PRE_LOAD, POST_LOAD], "phase", "logged_at")
    warehouse = scratch.store("warehouse")
    append_audit(warehouse, entries.filter(f"logged_at < {NEW_YEAR}"))
    append_audit(warehouse, entries.filter(f"logged_at >= {NEW_YEAR}"))
    return warehouse
