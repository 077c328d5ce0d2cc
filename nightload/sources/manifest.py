"""Parse the JSON manifests and primary key declarations that define what to extract."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from nightload.sources.locations import Location
from nightload.sources.store import is_table_name

# Required keys of a manifest entry. All values are strings, and an empty string means unset.
ENTRY_KEYS = (
    "active",
    "table",
    "fields",
    "join",
    "filter",
    "recursiveDateField",
    "order",
    "limit",
    "comment1",
    "comment2",
)
LIMIT_PATTERN = "[0-9]{1,9}"


class ManifestError(ValueError):
    """Raised when a manifest or key declaration is invalid."""


@dataclass(frozen=True)
class ManifestEntry:
    """Extraction settings for one table.

    Attributes:
        table: The source table name, in lowercase.
        active: Whether to extract the table. Inactive entries are not read or listed in the run.
        fields: The columns to extract, in order and optionally qualified. Empty means all columns.
        join: ``[LEFT] JOIN table ON ...`` or ``... USING (...)`` clauses.
        filter: A Spark SQL predicate, in which ``DATE()`` is the extract date.
        date_field: The column used to split a backfill into days.
        order: Comma-separated sort columns with ``ASC`` or ``DESC``.
        limit: The maximum number of rows to extract.
        comment1: ``-1`` for a full refresh, or the length of a lookback window in days.
        comment2: A phrase requesting a refresh by period, or a free-text note.
    """

    table: str
    active: bool = True
    fields: tuple[str, ...] = ()
    join: str = ""
    filter: str = ""
    date_field: str = ""
    order: str = ""
    limit: int | None = None
    comment1: str = ""
    comment2: str = ""


def split_fields(text: str) -> tuple[str, ...]:
    """Split a field list into lowercase names. Return an empty tuple for ``*`` or blank input."""
    if text.strip() in ("", "*"):
        return ()
    return tuple(name.strip().lower() for name in text.split(","))


def parse_manifest(text: str) -> list[ManifestEntry]:
    """Parse a manifest. Each entry must have exactly the ``ENTRY_KEYS``, with string values."""
    entries = [
        _parse_entry(entry_number, item)
        for entry_number, item in enumerate(_parse_json_objects(text), start=1)
    ]
    tables = [entry.table for entry in entries if entry.active]
    if duplicates := sorted({table for table in tables if tables.count(table) > 1}):
        raise ManifestError(f"tables with more than one active entry: {duplicates}")
    return entries


def parse_keys(text: str) -> dict[str, list[str]]:
    """Parse a key declaration into a lowercase mapping of ``table`` to ``primaryKey`` columns."""
    primary_keys = {}
    for item in _parse_json_objects(text):
        table, columns = item.get("table"), item.get("primaryKey")
        names = [table, *columns] if isinstance(columns, list) and columns else [None]
        if not all(isinstance(name, str) and name.strip() for name in names):
            raise ManifestError(f"a key needs a table and a list of columns: {item}")
        primary_keys[table.strip().lower()] = [
            column.strip().lower() for column in columns
        ]
    return primary_keys


def read_manifest(spark: SparkSession, path: str) -> list[ManifestEntry]:
    return parse_manifest(Location(spark, path).read_text())


def read_keys(spark: SparkSession, path: str) -> dict[str, list[str]]:
    return parse_keys(Location(spark, path).read_text())


def _parse_json_objects(text: str) -> list[dict]:
    try:
        items = json.loads(text)
    except json.JSONDecodeError as error:
        raise ManifestError(f"not JSON: {error}") from error
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        raise ManifestError("not a JSON array of objects")
    return items


def _parse_entry(entry_number: int, item: Mapping[str, object]) -> ManifestEntry:
    if mismatched_keys := sorted(set(item).symmetric_difference(ENTRY_KEYS)):
        raise ManifestError(
            f"entry {entry_number} has missing or unknown keys: {mismatched_keys}"
        )
    if not all(isinstance(value, str) for value in item.values()):
        raise ManifestError(f"entry {entry_number} has a value that is no string")
    settings = {key: text.strip() for key, text in item.items()}
    active = settings["active"].lower()
    if active not in ("true", "false"):
        raise ManifestError(f"entry {entry_number}: active is neither true nor false")
    if active == "true" and not is_table_name(settings["table"]):
        raise ManifestError(
            f"entry {entry_number}: {settings['table']!r} is no table name"
        )
    if settings["limit"] and not re.fullmatch(LIMIT_PATTERN, settings["limit"]):
        raise ManifestError(
            f"entry {entry_number}: limit {settings['limit']!r} is no row count"
        )
    return ManifestEntry(
        table=settings["table"].lower(),
        active=active == "true",
        fields=split_fields(settings["fields"]),
        join=settings["join"],
        filter=settings["filter"],
        date_field=settings["recursiveDateField"].lower(),
        order=settings["order"],
        limit=int(settings["limit"]) if settings["limit"] else None,
        comment1=settings["comment1"],
        comment2=settings["comment2"],
    )
