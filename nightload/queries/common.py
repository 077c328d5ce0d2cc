"""Shared query helpers for resolving run dates and building scratch warehouses."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.operators.refresh import TableRefresh
from nightload.operators.runs import with_run_date, get_pending_runs, get_run_policies
from nightload.plans.setup import initial_load
from nightload.session import run_concurrently
from nightload.sources.dataset import Dataset
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore
from nightload.specs import TableSpec

# Inclusive start and end dates of the reporting calendar used by these queries.
CALENDAR_SPAN = (date(2011, 1, 1), date(2021, 12, 31))


def get_settings_path(file_name: str) -> str:
    """Return the path of a manifest or key declaration bundled with the queries."""
    return f"file:{Path(__file__).resolve().with_name('manifests') / file_name}"


def dated_runs(data: Dataset) -> DataFrame:
    return with_run_date(
        data.read("sync_runs"), data.read("services"), data.read("stores")
    )


def get_pending_policies(data: Dataset) -> DataFrame:
    return get_run_policies(get_pending_runs(dated_runs(data)), data.read("run_tables"))


def preview_synced_table(data: Dataset, table: TableSpec) -> DataFrame:
    """Return a table with pending runs applied, without publishing. It must not have a parent."""
    scratch = Scratch(data.spark)
    policies = get_pending_policies(data)
    if not table.name_column:
        policies = policies.filter(F.col("table_name") == table.name)
    stored_df = data.stored(table.name)
    landed_df = data.landed(table.name)
    return (
        TableRefresh(table, stored_df, landed_df, scratch.save(policies))
        .apply(scratch)
        .rows
    )


def create_scratch_warehouse(
    data: Dataset,
    tables: Sequence[TableSpec] = (),
    copies: Sequence[str] = ("services", "stores"),
) -> TableStore:
    """Create a scratch warehouse with the stored rows of ``tables`` and all rows of ``copies``."""
    warehouse = Scratch(data.spark).store("warehouse")
    tasks = [
        partial(initial_load, warehouse, t, data.stored(t.name), data) for t in tables
    ]
    tasks += [partial(warehouse.create, name, data.read(name)) for name in copies]
    run_concurrently(data.spark, tasks)
    return warehouse
