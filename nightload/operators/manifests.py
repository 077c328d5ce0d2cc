"""Parse and validate a fleet's manifests, stored as one JSON string per row of ``services``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.functions.text import fully_matches
from nightload.operators.runs import with_policy
from nightload.sources.manifest import ENTRY_KEYS, LIMIT_PATTERN

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MANIFEST_KEY_TO_COLUMN = {
    "table": "table_name",
    "join": "row_join",
    "filter": "row_filter",
    "recursiveDateField": "date_field",
    "order": "row_order",
    "limit": "row_limit",
}


def _with_entries(services: DataFrame) -> DataFrame:
    """Add ``entries``, which is null unless the manifest is exactly a JSON array of objects.

    On its own, ``from_json`` also accepts a single object and ignores trailing content. To reject
    both, the manifest is wrapped in an outer array and followed by a sentinel that must also parse.
    """
    entry_schema = ", ".join(f"`{key}` STRING" for key in ENTRY_KEYS)
    sentinel = "string(xxhash64(manifest))"
    wrapped_json = F.expr(
        f"""concat('[', manifest, ',[{{"table":"', {sentinel}, '"}}]]')"""
    )
    parsed = F.from_json(
        wrapped_json, f"ARRAY<ARRAY<STRUCT<{entry_schema}>>>", STRICT_JSON_OPTIONS
    )
    is_valid = f"""size(_parsed) = 2 AND get(get(_parsed, 1), 0).table = {sentinel}
                   AND forall(get(_parsed, 0), entry -> entry IS NOT NULL)"""
    # Going through explode prevents each downstream filter from parsing the JSON again.
    return (
        services.withColumn("_parsed", F.explode(F.array(parsed)))
        .withColumn("entries", F.expr(f"CASE WHEN {is_valid} THEN get(_parsed, 0) END"))
        .drop("_parsed")
    )


def find_unreadable_manifests(services: DataFrame) -> DataFrame:
    """Return the services whose manifest is missing, truncated or not a JSON array of objects."""
    return (
        _with_entries(services)
        .filter("entries IS NULL")
        .select("service_id", "manifest")
    )


def _explode_entries(services: DataFrame) -> DataFrame:
    """One row per entry, and one with ``entry_no`` 0 for an unreadable manifest."""
    active_tables_sql = """transform(entries, entry ->
        if(lower(trim(entry.active)) = 'true', lower(trim(entry.table)), NULL))"""
    entries = (
        _with_entries(services)
        .selectExpr("service_id", "entries", f"{active_tables_sql} AS tables")
        .selectExpr(
            "service_id",
            "entries IS NULL AS unreadable",
            """inline_outer(transform(entries, (entry, i) -> struct(
                i + 1 AS entry_no, entry, array_position(tables, tables[i]) <= i AS repeated)))""",
        )
        .filter("unreadable OR entry_no IS NOT NULL")
        .selectExpr(
            "service_id",
            "coalesce(entry_no, 0) AS entry_no",
            "coalesce(repeated, false) AS repeated",
            *(
                f"nullif(trim(entry.`{k}`), '') AS {MANIFEST_KEY_TO_COLUMN.get(k, k)}"
                for k in ENTRY_KEYS
            ),
        )
    )
    field_names_sql = "transform(split(fields, ','), name -> substring_index(lower(trim(name)), '.', -1))"
    return entries.withColumns(
        {
            "table_name": F.lower("table_name"),
            "active": F.expr("lower(active) <=> 'true'"),
            "repeated": F.expr("repeated AND table_name IS NOT NULL"),
            "field_names": F.expr(
                f"CASE WHEN fields <> '*' THEN {field_names_sql} END"
            ),
            "row_limit": F.when(
                fully_matches("row_limit", LIMIT_PATTERN),
                F.expr("try_cast(row_limit AS INT)"),
            ),
        }
    )


def parse_manifest_entries(services: DataFrame) -> DataFrame:
    """Return one typed row per entry of each readable manifest, with unset values as null.

    ``repeated`` flags an active entry whose table already appears in an earlier active entry.
    """
    return _explode_entries(services).filter("entry_no > 0")


def find_manifest_problems(services: DataFrame) -> DataFrame:
    """Find settings that would lose or duplicate warehouse rows, one row per entry and problem."""
    problems = {
        "unreadable": "entry_no = 0",
        "no_table": "active AND table_name IS NULL",
        "repeated_table": "repeated",
        "filter_with_full": "active AND mode = 'full' AND row_filter IS NOT NULL",
        "partial_without_filter": "active AND mode NOT IN ('full', 'none') AND row_filter IS NULL",
        "no_purge": "active AND mode = 'none'",
    }
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in problems.items()
    )
    return (
        with_policy(_explode_entries(services))
        .selectExpr(
            "service_id",
            "entry_no",
            f"explode(array({checks_sql})) AS problem",
            "table_name",
        )
        .filter("problem IS NOT NULL")
    )
