"""Extract one source's tables to a landing area."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from nightload.functions.policies import FULL_REFRESH
from nightload.operators.extraction import extract, extract_days
from nightload.session import run_concurrently
from nightload.sources.databases import Source
from nightload.sources.landing import (
    METADATA_TABLES,
    RUN_TABLE_LIST,
    IncompleteExtractError,
    extracting_to,
)
from nightload.sources.layouts import Layout
from nightload.sources.literals import create_literal_df
from nightload.sources.manifest import (
    ManifestEntry,
    ManifestError,
    read_keys,
    read_manifest,
)
from nightload.sources.store import TableStore

log = logging.getLogger(__name__)

TABLE_LIST_SCHEMA = """row_id BIGINT, table_name STRING, comment1 STRING, comment2 STRING,
                       primary_key ARRAY<STRING>"""


def run_manifest(
    manifest_path: str,
    source: Source,
    landing: TableStore,
    as_of: date | None = None,
    keys: str | None = None,
) -> list[str]:
    """Extract every active table in a manifest to the landing area, overwriting earlier extracts.

    All entries are validated against the source before any write. The run's table list includes
    both comment fields and the primary key from the ``keys`` file. Returns the landed table names.
    """
    spark = landing.spark
    entries = [entry for entry in read_manifest(spark, manifest_path) if entry.active]
    primary_keys = read_keys(spark, keys) if keys else {}
    tables = {entry.table: extract(entry, source, as_of) for entry in entries}
    for entry in entries:
        _validate_entry(entry, tables[entry.table], primary_keys.get(entry.table, []))
    table_list = [
        {
            "row_id": row_id,
            "table_name": entry.table,
            "comment1": entry.comment1,
            "comment2": entry.comment2,
            "primary_key": primary_keys.get(entry.table),
        }
        for row_id, entry in enumerate(entries, start=1)
    ]
    outputs = {
        **tables,
        RUN_TABLE_LIST: create_literal_df(spark, table_list, TABLE_LIST_SCHEMA),
    }
    with extracting_to(landing):
        landing.replace_all(outputs)
    return list(tables)


def _validate_entry(
    entry: ManifestEntry, rows: DataFrame, key_columns: list[str]
) -> None:
    if entry.table in METADATA_TABLES:
        raise ManifestError(
            f"{entry.table} is the name of the landing area's own table"
        )
    if missing := sorted(set(key_columns).difference(map(str.lower, rows.columns))):
        raise ManifestError(f"{entry.table}: key columns {missing} aren't shipped")
    if entry.filter and entry.comment1 == FULL_REFRESH:
        log.warning(
            "%s has a filter but is refreshed in full: the warehouse will keep only these rows",
            entry.table,
        )


def snapshot_table(source: Source, table: str, landing: TableStore) -> int:
    """Copy a full table to the landing area with its source schema and return the row count."""
    rows = source.read(table)
    source_count, _ = run_concurrently(
        landing.spark, [rows.count, partial(landing.replace, table, rows)]
    )
    landed_count = landing.read(table).count()
    if landed_count != source_count:
        raise IncompleteExtractError(
            f"{table}: the source has {source_count} rows but {landed_count} landed"
        )
    return landed_count


def backfill(
    entry: ManifestEntry,
    source: Source,
    landing: TableStore,
    first_day: date,
    last_day: date,
) -> None:
    """Extract a date range in one pass, overwriting only the daily partitions in that range."""
    days = (
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    )
    landing.replace(
        entry.table,
        extract_days(entry, source, first_day, last_day),
        Layout(split_by=("extract_day",)),
        partitions=[f"extract_day={day}" for day in days],
    )
