"""Readers for the operational source databases. Each source provides its own schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from nightload.sources.locations import Location
from nightload.sources.manifest import ManifestError
from nightload.sources.read_ranges import build_partition_predicates
from nightload.sources.store import is_table_name

# Text formats are read as strings unless a schema is declared. Schema inference would lose leading
# zeros and precision, and could produce different types from run to run.
FILE_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        # By default "" is also read as null. A sentinel that no file contains keeps them distinct.
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    },
}


class UnknownTableError(ManifestError):
    """Raised when the source has no table with the requested name."""


class Source(Protocol):
    def read(self, table: str) -> DataFrame:
        """Read a full table by its lower-case name. Spark pushes down filters and projections."""


@dataclass(frozen=True)
class DataFrameSource:
    """A source backed by existing DataFrames."""

    tables: Mapping[str, DataFrame]

    def read(self, table: str) -> DataFrame:
        if table not in self.tables:
            raise UnknownTableError(f"the source has no table {table}")
        return self.tables[table]


@dataclass(frozen=True)
class FileSource:
    """Tables exported to ``<location>/<table>`` or ``<location>/<table>.<kind>``.

    File and directory names are matched case-insensitively.

    Attributes:
        options: Options for Spark's reader.
        schemas: Optional DDL schema per table. A value that doesn't match it fails the extract.
    """

    spark: SparkSession
    kind: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict)
    schemas: Mapping[str, str] = field(default_factory=dict)

    def read(self, table: str) -> DataFrame:
        folder = Location(self.spark, self.location)
        for name in folder.children():
            if name.lower() in (table, f"{table}.{self.kind}"):
                reader = self.spark.read.options(
                    **FILE_FORMAT_OPTIONS[self.kind] | dict(self.options)
                )
                return reader.load(
                    (folder / name).path, self.kind, self.schemas.get(table)
                )
        raise UnknownTableError(f"{self.location} has no table {table}")


@dataclass(frozen=True)
class JdbcSource:
    """A live database read over JDBC.

    Attributes:
        options: Spark's JDBC options, such as ``user`` and ``password``.
        split_by: Comma-separated numeric, date or time partition columns for each large table. The
            table is then read in ``connections`` ranges with equal row counts, not by one task.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def read(self, table: str) -> DataFrame:
        if not is_table_name(table):
            raise UnknownTableError(f"not a table name: {table!r}")
        predicates = None
        if table in self.split_by:
            columns = [column.strip() for column in self.split_by[table].split(",")]
            predicates = build_partition_predicates(
                self._ask, table, columns, self.connections
            )
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._settings
        )

    @property
    def _settings(self) -> dict[str, str]:
        return {"fetchsize": "10000", **self.options}

    def _ask(self, query: str) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", url=self.url, query=query, **self._settings
        )


class CachedSource:
    """A source wrapper that resolves each table's schema and file listing only once."""

    def __init__(self, source: Source):
        self.read = cache(source.read)


def open_source(
    spark: SparkSession,
    kind: str,
    location: str,
    options: Mapping[str, str] | None = None,
    split_by: Mapping[str, str] | None = None,
    schemas: Mapping[str, str] | None = None,
) -> Source:
    """Create a source from a file format and a directory, or from ``jdbc`` and a URL."""
    if kind == "jdbc":
        return JdbcSource(spark, location, options or {}, split_by or {})
    if kind not in FILE_FORMAT_OPTIONS:
        raise ValueError(
            f"unknown kind of source {kind!r}; use jdbc or one of {list(FILE_FORMAT_OPTIONS)}"
        )
    schemas = {table.lower(): ddl for table, ddl in (schemas or {}).items()}
    return FileSource(spark, kind, str(location), options or {}, schemas)
