"""Extract all services' tables in one job, using each service's manifest and local date."""

import logging
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.operators.extraction import STRING_LITERAL, extract, parse_joins
from nightload.operators.fleet import (
    QueryShapes,
    batch_query_shapes,
    failing_services,
    planned_entries,
    extract_service_rows,
    flag_invalid_fields,
)
from nightload.operators.manifests import find_unreadable_manifests
from nightload.operators.merges import union_by_name
from nightload.operators.runs import CALL_KEYS
from nightload.session import run_concurrently
from nightload.sources.databases import CachedSource, Source, UnknownTableError
from nightload.sources.landing import (
    METADATA_TABLES,
    RUN_REGISTRY,
    REPORT,
    RUN_TABLE_LIST,
    extracting_to,
)
from nightload.sources.literals import create_literal_df
from nightload.sources.manifest import ManifestEntry, ManifestError
from nightload.sources.receipts import (
    BATCH_KEY,
    RECEIPT_SCHEMA,
    build_receipt_aggregates,
    write_receipts,
)
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore, is_table_name

log = logging.getLogger(__name__)

EXTRACTED = "extracted"
INVALID = "invalid entry"
FAILING = "failing entry"
MISSING_SERVICE = "rows without a service"

SHAPES_PER_PASS = 500
# SQLSTATE class for data exceptions, such as an overflow or a failed cast.
DATA_ERROR_SQLSTATE_CLASS = "22"

# Shops supply these expressions, so they must not read other tables or call into the JVM.
ALLOWED_CALLS = set("""and or not in between like case when then else on using
       abs add_months cast coalesce date date_add date_sub datediff day last_day length lower month
       nullif round substring to_date trim trunc try_cast upper year""".split())
FORBIDDEN_SQL_PATTERN = re.compile(
    r"\b(?:select|from|table|values)\b|[`;'\"]|--|/\*", re.IGNORECASE
)


def extract_fleet(
    services: DataFrame, runs: DataFrame, source: Source, landing: TableStore
) -> DataFrame:
    """Extract each service's manifest entries to the landing area as the batch for its run.

    An invalid or failing entry is reported and left out of its run's table list, so it triggers no
    purge. It doesn't block the service's other entries or the same entry for other services. Every
    other entry gets a receipt, so a file lost before the sync puts only its own runs on hold.

    Args:
        services: ``service_id`` and ``manifest``.
        runs: One row per service, with ``sync_id``, ``synced_at_utc`` and ``run_date``.
        source: Tables of the whole fleet, each with a ``service_id``.
        landing: Receives the report and all sync inputs, overwriting any earlier extract.

    Returns:
        The report: the ``status`` and ``landed_rows`` of every active entry, and a row with
        ``entry_no`` 0 for every unreadable manifest. Source rows with a null ``service_id`` are
        never extracted, and are counted as ``ownerless_rows`` in an extra row for their table.
    """
    with extracting_to(landing), Scratch(landing.spark) as scratch:
        job = _FleetExtract(
            scratch.save(planned_entries(services, runs)), source, landing, scratch
        )
        for shapes in batch_query_shapes(job.entries, SHAPES_PER_PASS):
            job.land(shapes)
        job.describe(find_unreadable_manifests(services))
    return landing.read(REPORT)


class _FleetExtract:
    """State of a running extract: the tables written, and the rejected entries with reasons."""

    def __init__(
        self, entries: DataFrame, source: Source, landing: TableStore, scratch: Scratch
    ):
        self.entries = entries
        self.source = CachedSource(source)
        self.landing = landing
        self.scratch = scratch
        self.tables: set[str] = set()
        self.refusals: dict[int, str] = {}
        self.failures = [_mark_failed(entries.limit(0), FAILING)]

    def land(self, shapes: QueryShapes) -> None:
        shapes_by_table = defaultdict(dict)
        for shape, entry in shapes.items():
            shapes_by_table[entry.table][shape] = entry
        run_concurrently(
            self.landing.spark,
            [partial(self._land_table, *t) for t in shapes_by_table.items()],
        )

    def _land_table(self, table: str, shapes: QueryShapes) -> None:
        for shape, entry in shapes.items():
            if reason := _get_rejection_reason(entry, self.source):
                self.refusals[shape] = reason
        if valid_shapes := {
            shape: shapes[shape] for shape in shapes if shape not in self.refusals
        }:
            entries = flag_invalid_fields(
                self.entries.filter(F.col("shape").isin(*valid_shapes)),
                self.source.read(table).columns,
            )
            self.failures.append(_mark_failed(entries.filter("bad_fields"), INVALID))
            self._write(table, valid_shapes, entries.filter("NOT bad_fields"))

    def _write(self, table: str, shapes: QueryShapes, entries: DataFrame) -> None:
        """Write all services in one pass, excluding those whose rows make a filter fail.

        One extra scan finds all such services. Only join failures need isolating by bisection.
        """
        if self._written(table, shapes, entries):
            return
        with _suppress_data_errors(table):
            failed_services = self.scratch.save(
                failing_services(shapes, entries, self.source)
            )
            self.failures.append(
                _mark_failed(entries.join(failed_services, "service_id"), FAILING)
            )
            entries = entries.join(failed_services, "service_id", "left_anti")
        self._write_in_halves(table, shapes, entries)

    def _write_in_halves(
        self, table: str, shapes: QueryShapes, entries: DataFrame, seed: int = 0
    ) -> None:
        if self._written(table, shapes, entries):
            return
        if entries.count() <= 1:
            self.failures.append(_mark_failed(entries, FAILING))
            return
        in_first_half = F.xxhash64("service_id", F.lit(seed)) < 0
        for predicate in (in_first_half, ~in_first_half):
            self._write_in_halves(table, shapes, entries.filter(predicate), seed + 1)

    def _written(self, table: str, shapes: QueryShapes, entries: DataFrame) -> bool:
        write = self.landing.append if table in self.tables else self.landing.replace
        with _suppress_data_errors(table):
            write(table, extract_service_rows(shapes, entries, self.source))
            self.tables.add(table)
            return True
        return False

    def describe(self, unreadable: DataFrame) -> None:
        """Write run metadata and receipts for the extracted entries, and a report for all entries."""
        rejections = [
            {"shape": shape, "refusal": reason}
            for shape, reason in self.refusals.items()
        ]
        rejections_df = create_literal_df(
            self.landing.spark, rejections, "shape BIGINT, refusal STRING"
        )
        entries_with_status = self.scratch.save(
            self.entries.join(rejections_df, "shape", "left")
            .join(union_by_name(self.failures), ["service_id", "entry_no"], "left")
            .withColumn(
                "status", F.expr(f"coalesce(fault, refusal, failure, '{EXTRACTED}')")
            )
        )
        extracted = entries_with_status.filter(f"status = '{EXTRACTED}'")
        receipts = self.scratch.save(
            extracted.join(self._measured_batches(), BATCH_KEY, "left").fillna(
                {"row_count": 0}
            )
        )
        write_receipts(self.landing, receipts)
        report_dfs = [
            receipts.withColumnRenamed("row_count", "landed_rows"),
            entries_with_status.filter(f"status <> '{EXTRACTED}'"),
            unreadable.selectExpr(
                "service_id", "0 AS entry_no", "'unreadable manifest' AS status"
            ),
            self._ownerless_rows().selectExpr(
                "*", "0 AS entry_no", f"'{MISSING_SERVICE}' AS status"
            ),
        ]
        count_columns = [
            f"coalesce({name}, 0) AS {name}"
            for name in ("landed_rows", "ownerless_rows")
        ]
        entry_columns = [
            "service_id",
            "entry_no",
            "table_name",
            "sync_id",
            "run_date",
            "status",
        ]
        table_list_columns = [
            "bigint(entry_no) AS row_id",
            "sync_id",
            "table_name",
            "comment1",
            "comment2",
        ]
        self.landing.replace_all(
            {
                RUN_REGISTRY: extracted.select(
                    "sync_id", "service_id", "synced_at_utc"
                ).distinct(),
                RUN_TABLE_LIST: extracted.selectExpr(*table_list_columns),
                REPORT: union_by_name(report_dfs).selectExpr(
                    *entry_columns, *count_columns
                ),
            }
        )

    def _measured_batches(self) -> DataFrame:
        """Compute a receipt for each non-empty batch."""
        receipts = [create_literal_df(self.landing.spark, [], RECEIPT_SCHEMA)]
        for name in sorted(self.tables):
            rows = self.landing.read(name)
            metadata = {
                "table_name": F.lit(name),
                "column_types": F.lit(rows.schema.simpleString()),
            }
            receipts.append(
                rows.groupBy(*CALL_KEYS)
                .agg(*build_receipt_aggregates(rows.schema))
                .withColumns(metadata)
            )
        return union_by_name(receipts)

    def _ownerless_rows(self) -> DataFrame:
        source_dfs = [
            create_literal_df(
                self.landing.spark, [], "service_id STRING, table_name STRING"
            )
        ] + [
            self.source.read(name).selectExpr("service_id", f"'{name}' AS table_name")
            for name in sorted(self.tables)
        ]
        orphans_by_table = (
            union_by_name(source_dfs).filter("service_id IS NULL").groupBy("table_name")
        )
        return orphans_by_table.agg(F.expr("count(*) AS ownerless_rows"))


def _mark_failed(entries: DataFrame, reason: str) -> DataFrame:
    return entries.select("service_id", "entry_no", F.lit(reason).alias("failure"))


@contextmanager
def _suppress_data_errors(table: str) -> Iterator[None]:
    """Log and suppress Spark errors caused by the table's values. Re-raise all others."""
    try:
        yield
    except PySparkException as error:
        if not (error.getSqlState() or "").startswith(DATA_ERROR_SQLSTATE_CLASS):
            raise
        log.warning(
            "a manifest entry fails on a row of %s: %s", table, error.getMessage()
        )


def _get_rejection_reason(entry: ManifestEntry, source: Source) -> str | None:
    """Return why the entry can't be resolved against the source, or None. Reads no rows."""
    try:
        for sql in (entry.join, entry.filter, *entry.fields):
            _require_plain_sql(sql)
        for table in (entry.table, *(join.table for join in parse_joins(entry))):
            is_reserved = not is_table_name(table) or table in METADATA_TABLES
            if is_reserved or "service_id" not in map(
                str.lower, source.read(table).columns
            ):
                raise UnknownTableError(f"{table} is no table that services keep")
        extract(replace(entry, limit=None), source, as_of=date(2000, 1, 1))
    except UnknownTableError:
        return "unknown table"
    except ManifestError as error:
        log.warning("skipping a manifest entry: %s", error)
        return INVALID
    return None


def _require_plain_sql(sql: str) -> None:
    masked_sql = re.sub(STRING_LITERAL, " 0 ", sql)
    function_calls = {name.lower() for name in re.findall(r"(\w+)\s*\(", masked_sql)}
    # Escapes and ${...} variable substitution also apply inside string literals.
    if (
        "\\" in sql
        or "${" in sql
        or FORBIDDEN_SQL_PATTERN.search(masked_sql)
        or not function_calls <= ALLOWED_CALLS
    ):
        raise ManifestError(
            f"more than columns, constants and simple functions in: {sql}"
        )
