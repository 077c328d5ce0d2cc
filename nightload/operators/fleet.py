"""Apply many services' manifest entries to a shared table in a few scans.

Manifests are stored as data, but their fields, joins and filters must become Spark expressions.
Fleets copy manifests from a few templates, so only the distinct *query shapes* are compiled.
Each service's shape, date and limit stay in a DataFrame that is joined to the source. So do the
fields of an entry without a join, since they can only refer to the table's own columns.
A table is scanned once per distinct join and sort order, regardless of the number of services.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightload.operators.extraction import (
    can_use_semi_join,
    matching_rows,
    output_columns,
    sort_order,
)
from nightload.operators.manifests import parse_manifest_entries
from nightload.operators.merges import union_by_name
from nightload.operators.ordered import assign_consecutive_ids_per_key
from nightload.operators.runs import CALL_KEYS, NO_LOCAL_DATE
from nightload.sources.databases import Source
from nightload.sources.manifest import ManifestEntry, split_fields

# Entries keyed by shape ID. An entry's limit is the maximum across the services using that shape.
QueryShapes = Mapping[int, ManifestEntry]

# Up to this limit, Spark keeps only the top N rows per service in each task before the shuffle.
MAX_WINDOW_LIMIT = 1000


def planned_entries(services: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the active entries with their service's run and either a ``fault`` or a ``shape``."""
    fault_sql = f"""CASE WHEN table_name IS NULL THEN 'no table'
                     WHEN repeated THEN 'repeated table'
                     WHEN run_date IS NULL THEN '{NO_LOCAL_DATE}' END"""
    shape_sql = (
        "struct(table_name, fields, row_join, row_filter, row_order, row_limit IS NULL)"
    )
    return (
        parse_manifest_entries(services)
        .filter("active")
        .join(
            runs.select(*CALL_KEYS, "synced_at_utc", "run_date"), "service_id", "left"
        )
        .withColumns(
            {
                "fault": F.expr(fault_sql),
                "own_fields": F.expr("if(row_join IS NULL, field_names, NULL)"),
                "fields": F.expr("if(row_join IS NULL, NULL, fields)"),
            }
        )
        .withColumn(
            "shape", F.expr(f"if(fault IS NULL, xxhash64(to_json({shape_sql})), NULL)")
        )
    )


def batch_query_shapes(entries: DataFrame, batch_size: int) -> Iterator[QueryShapes]:
    """Yield the query shapes of the planned entries in batches small enough to compile."""
    distinct_shapes = (
        entries.filter("shape IS NOT NULL")
        .groupBy("shape", "table_name", "fields", "row_join", "row_filter", "row_order")
        .agg(F.max("row_limit").alias("largest_limit"))
        .fillna("")
    )
    for batch in batched(distinct_shapes.toLocalIterator(), batch_size):
        yield {
            shape_id: ManifestEntry(
                table, True, split_fields(fields), join, where, order=order, limit=limit
            )
            for shape_id, table, fields, join, where, order, limit in batch
        }


def flag_invalid_fields(entries: DataFrame, table_columns: Sequence[str]) -> DataFrame:
    """Add ``bad_fields``, true if ``own_fields`` has duplicates or columns the table lacks."""
    valid_fields = F.array_intersect(
        "own_fields", F.lit([column.lower() for column in table_columns])
    )
    return entries.withColumn(
        "bad_fields", (F.size(valid_fields) < F.size("own_fields")).eqNullSafe(True)
    )


def extract_service_rows(
    shapes: QueryShapes, entries: DataFrame, source: Source
) -> DataFrame:
    """Extract one table's rows for the services using these shapes, with their run's ``sync_id``.

    Columns that a service doesn't select are null in its rows.
    """
    return union_by_name(
        _scan(group, entries, source) for group in _group_by_scan(shapes, source)
    )


def failing_services(
    shapes: QueryShapes, entries: DataFrame, source: Source
) -> DataFrame:
    """Return the ``service_id`` of each service whose filter raises an error on any of its rows."""
    # On dates, try_add turns an error anywhere in its arguments into null.
    probe_sql = "try_add(DATE '2000-01-01', if({}, 1, 0)) IS NULL"
    probe_shapes = {
        s: replace(e, filter=probe_sql.format(e.filter or "true"))
        for s, e in shapes.items()
    }
    failing_dfs = (
        _apply_service_filters(group, entries, source)
        for group in _group_by_scan(probe_shapes, source)
    )
    return union_by_name(
        df.selectExpr("_service AS service_id") for df in failing_dfs
    ).distinct()


def _group_by_scan(shapes: QueryShapes, source: Source) -> Iterable[QueryShapes]:
    """Group shapes that can share a scan: those differing only in fields, filter or limit value."""
    shapes_by_scan = defaultdict(dict)
    for shape_id, entry in sorted(shapes.items()):
        semi_join = can_use_semi_join(entry, source.read(entry.table).columns)
        shapes_by_scan[entry.join, entry.order, entry.limit is None, semi_join][
            shape_id
        ] = entry
    return shapes_by_scan.values()


def _apply_service_filters(
    shapes: QueryShapes, entries: DataFrame, source: Source
) -> DataFrame:
    """Return the rows that pass their service's filter, joined to that service's settings."""
    base_entry = next(iter(shapes.values()))
    table = source.read(base_entry.table)
    settings = entries.filter(_in_predicate_sql("shape", shapes)).selectExpr(
        "service_id AS _service",
        "sync_id AS _run",
        "run_date AS _as_of",
        "shape AS _shape",
        "row_limit AS _limit",
        "own_fields AS _fields",
    )
    filter_cases = " ".join(
        f"WHEN {s}L THEN ({entry.filter or 'true'})" for s, entry in shapes.items()
    )
    return matching_rows(
        table.join(settings, F.expr("service_id = _service")),
        # The ELSE branch prevents a single filter from being pushed down to other services' rows.
        replace(base_entry, filter=f"CASE _shape {filter_cases} ELSE _run IS NULL END"),
        source,
        day="_as_of",
        semi_join=can_use_semi_join(base_entry, table.columns),
        shared=["service_id"],
    )


def _scan(shapes: QueryShapes, entries: DataFrame, source: Source) -> DataFrame:
    base_entry = next(iter(shapes.values()))
    table = source.read(base_entry.table)
    row_struct = _output_struct(shapes, table.columns)
    rows = _apply_service_filters(shapes, entries, source).withColumn(
        "_row", row_struct
    )
    if base_entry.limit is not None:
        order_by = [*sort_order(base_entry, table.columns), F.col("_row")]
        rows = _limit_per_service(
            rows, order_by, max(entry.limit for entry in shapes.values())
        )
    return rows.select("_row.*")


def _output_struct(shapes: QueryShapes, table_columns: Sequence[str]) -> Column:
    sources_by_output = defaultdict(lambda: defaultdict(list))
    for shape_id, entry in shapes.items():
        for name, column in output_columns(entry, table_columns).items():
            sources_by_output[name.lower()][column].append(shape_id)
    fields = [F.expr("_service AS service_id"), F.expr("_run AS sync_id")]
    for name, shape_ids_by_column in sources_by_output.items():
        if name not in CALL_KEYS:
            cases = (
                f"WHEN {_in_predicate_sql('_shape', ids)} THEN {c}"
                for c, ids in shape_ids_by_column.items()
            )
            is_selected = F.isnull("_fields") | F.array_contains("_fields", name)
            fields.append(
                F.when(is_selected, F.expr(f"CASE {' '.join(cases)} END")).alias(name)
            )
    return F.struct(*fields)


def _limit_per_service(
    rows: DataFrame, order_by: Sequence[Column], max_limit: int
) -> DataFrame:
    if max_limit <= MAX_WINDOW_LIMIT:
        row_number = F.row_number().over(
            Window.partitionBy("_service").orderBy(*order_by)
        )
        ranked = rows.withColumn("_place", row_number).filter(f"_place <= {max_limit}")
    else:
        keep = ["_service", "_limit", "_row"]
        ranked = assign_consecutive_ids_per_key(
            rows, ["_service"], order_by, "_place", keep=keep
        )
    return ranked.filter("_place <= _limit")


def _in_predicate_sql(column: str, shape_ids: Iterable[int]) -> str:
    return f"{column} IN ({', '.join(f'{shape_id}L' for shape_id in shape_ids)})"
