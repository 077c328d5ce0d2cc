"""Turn a manifest entry into a lazy plan: read, join, filter, order, limit and project."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightload.operators.joins import null_safe_join
from nightload.operators.ordered import assign_consecutive_ids
from nightload.sources.databases import Source
from nightload.sources.manifest import ManifestEntry, ManifestError

STRING_LITERAL = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
DATE_CALL = re.compile(rf"({STRING_LITERAL})|\bDATE\s*\(\s*\)", re.IGNORECASE)
JOIN_START = re.compile(r"\b(?:(?:INNER|(LEFT)(?:\s+OUTER)?)\s+)?JOIN\b", re.IGNORECASE)
JOIN_BODY = re.compile(
    r"(\w+)(?:\s+(?:AS\s+)?(\w+))??\s+(?:USING\s*\(([\w\s,]+)\)|ON\b(.+))",
    re.IGNORECASE | re.DOTALL,
)
SORT_TERM = re.compile(
    r"([\w.]+)(?:\s+(ASC|DESC))?(?:\s+NULLS\s+(FIRST|LAST))?", re.IGNORECASE
)

# Maximum number of rows that a limit may collect in one task. Larger limits use a distributed sort,
# which produces the same rows, order and types.
MAX_TOP_ROWS = 100_000
POSITION_TYPE = "bigint"


@dataclass(frozen=True)
class Join:
    table: str
    alias: str
    outer: bool
    using: tuple[str, ...]
    on: str


def substitute_date(sql: str, day: str | None) -> str:
    """Replace each ``DATE()`` outside string literals with the SQL expression ``day``."""

    def substitute(match: re.Match) -> str:
        if not (match[1] or day):
            raise ManifestError(f"an as-of date is needed for: {sql}")
        return match[1] or day

    return DATE_CALL.sub(substitute, sql)


def parse_joins(entry: ManifestEntry) -> list[Join]:
    prefix, *parts = JOIN_START.split(entry.join)
    bodies = [JOIN_BODY.fullmatch(text.strip()) for text in parts[1::2]]
    if prefix.strip() or not all(bodies):
        raise ManifestError(f"{entry.table}: unreadable join: {entry.join}")
    return [
        Join(
            table=body[1].lower(),
            alias=(body[2] or body[1]).lower(),
            outer=bool(left_keyword),
            using=tuple(re.findall(r"\w+", (body[3] or "").lower())),
            on=body[4] or "true",
        )
        for left_keyword, body in zip(parts[::2], bodies)
    ]


def qualify_column(entry: ManifestEntry, name: str, base_columns: Sequence[str]) -> str:
    """Qualify a field with the base table, unless it names or exists only in a joined table."""
    qualifier, _, column = name.lower().rpartition(".")
    if qualifier in [join.alias for join in parse_joins(entry)]:
        return f"`{qualifier}`.`{column}`"
    if column in map(str.lower, base_columns):
        return f"`{entry.table}`.`{column}`"
    return f"`{column}`"


def output_columns(entry: ManifestEntry, base_columns: Sequence[str]) -> dict[str, str]:
    """Map each output column name to its source column, in output order."""
    if not entry.fields:
        return {column: f"`{entry.table}`.`{column}`" for column in base_columns}
    projection = {
        f.rpartition(".")[2]: qualify_column(entry, f, base_columns)
        for f in entry.fields
    }
    if len(projection) < len(entry.fields):
        raise ManifestError(f"{entry.table}: two fields have the same name")
    return projection


def sort_order(entry: ManifestEntry, base_columns: Sequence[str]) -> list[Column]:
    """Parse the entry's order into sort expressions. Nulls sort lowest by default."""
    order = []
    for text in filter(None, entry.order.split(",")):
        term = SORT_TERM.fullmatch(text.strip())
        if not term:
            raise ManifestError(f"{entry.table}: unreadable order: {entry.order}")
        direction = (term[2] or "asc") + (f"_nulls_{term[3]}" if term[3] else "")
        order.append(
            getattr(F, direction.lower())(qualify_column(entry, term[1], base_columns))
        )
    return order


def can_use_semi_join(entry: ManifestEntry, base_columns: Sequence[str]) -> bool:
    """Return whether the entry has one inner join and selects and sorts by base columns only."""
    joins = parse_joins(entry)
    referenced = [*entry.fields, *(term[0] for term in SORT_TERM.findall(entry.order))]
    base_only = all(
        qualify_column(entry, name, base_columns).startswith(f"`{entry.table}`.")
        for name in referenced
    )
    return len(joins) == 1 and not joins[0].outer and base_only


def matching_rows(
    rows: DataFrame,
    entry: ManifestEntry,
    source: Source,
    day: str | None,
    semi_join: bool,
    shared: Sequence[str] = (),
) -> DataFrame:
    """Apply the entry's joins and filter to the rows of its base table.

    Args:
        day: SQL expression to substitute for ``DATE()``.
        semi_join: Use the join only as a filter, so that multiple matches don't duplicate rows.
        shared: Additional join keys on which every joined table must match the base table.
    """
    if not semi_join:
        return _join_and_filter(rows, entry, source, day, shared)
    # Join only the distinct values of the columns that the conditions reference, so a key that is
    # frequent on both sides doesn't cause a many-to-many row explosion.
    tokens = set(
        re.findall(
            r"\w+", f"{entry.join} {entry.filter} {day} {' '.join(shared)}".lower()
        )
    )
    join_keys = [
        c for c in rows.columns if tokens.issuperset(re.findall(r"\w+", c.lower()))
    ]
    distinct_keys = rows.select(*join_keys).distinct()
    filtered = _join_and_filter(distinct_keys, entry, source, day, shared)
    matched_keys = filtered.select(
        *(f"`{entry.table}`.`{column}`" for column in join_keys)
    ).distinct()
    return null_safe_join(rows, matched_keys, join_keys, "left_semi").alias(entry.table)


def _join_and_filter(
    rows: DataFrame,
    entry: ManifestEntry,
    source: Source,
    day: str | None,
    shared: Sequence[str],
) -> DataFrame:
    rows = rows.alias(entry.table)
    for join in parse_joins(entry):
        join_keys = {c: f"`{entry.table}`.`{c}`" for c in shared} | {
            c: f"`{c}`" for c in join.using
        }
        right = source.read(join.table).withColumns(
            {f"_{join.alias}_{c}": F.col(c) for c in join_keys}
        )
        predicates = [
            f"{left_key} = `_{join.alias}_{column}`"
            for column, left_key in join_keys.items()
        ]
        on = F.expr(" AND ".join([*predicates, "true"])) & F.expr(
            substitute_date(join.on, day)
        )
        how = "left" if join.outer else "inner"
        rows = rows.join(right.drop(*join.using).alias(join.alias), on, how)
    return rows.filter(substitute_date(entry.filter or "true", day))


def extract(
    entry: ManifestEntry,
    source: Source,
    as_of: date | None = None,
    position: str | None = None,
) -> DataFrame:
    """Return the rows selected by a manifest entry.

    Args:
        as_of: The date to substitute for ``DATE()``. The system clock is never used.
        position: For an ordered entry, the name of a 1-based row number column to add.

    Raises:
        ManifestError: The entry references an unknown table or column, or isn't valid SQL.
    """
    table = source.read(entry.table)
    day = f"DATE '{as_of}'" if as_of else None
    select_exprs = [
        f"{c} AS `{name}`" for name, c in output_columns(entry, table.columns).items()
    ]
    try:
        rows = matching_rows(
            table, entry, source, day, can_use_semi_join(entry, table.columns)
        )
        rows = sort_and_limit(
            rows, sort_order(entry, table.columns), entry.limit, select_exprs, position
        )
    except AnalysisException as error:
        raise ManifestError(f"{entry.table}: {error.getMessage()}") from error
    return rows


def sort_and_limit(
    rows: DataFrame,
    order: Sequence[Column],
    limit: int | None,
    columns: Sequence[str],
    position: str | None = None,
) -> DataFrame:
    """Sort, limit and select ``columns``, adding a row number column if ``position`` names one."""
    position_columns = [position] if position else []
    if limit is None and not position:
        return (rows.orderBy(*order) if order else rows).selectExpr(*columns)
    packed = rows.withColumn("_row", F.expr(f"struct({', '.join(columns)})"))
    # Break ties on the output values so that the extract is deterministic.
    order = [*order, F.col("_row")]
    if limit is not None and limit <= MAX_TOP_ROWS:
        top_rows = packed.orderBy(*order).limit(limit)
        if position:
            row_number = F.row_number().over(Window.orderBy(*order))
            top_rows = top_rows.withColumn(position, row_number.cast(POSITION_TYPE))
        return top_rows.select("_row.*", *position_columns)
    numbered = assign_consecutive_ids(packed, order, "_place", keep=["_row"])
    if limit is not None:
        numbered = numbered.filter(F.col("_place") <= limit)
    position_columns = [
        F.col("_place").cast(POSITION_TYPE).alias(name) for name in position_columns
    ]
    return numbered.orderBy("_place").select("_row.*", *position_columns)


def extract_days(
    entry: ManifestEntry, source: Source, first_day: date, last_day: date
) -> DataFrame:
    """Extract the rows whose date field is in the inclusive range, adding ``extract_day``.

    The range replaces the entry's filter and limit, which apply to the nightly extract.
    """
    if not entry.date_field:
        raise ManifestError(f"{entry.table}: a backfill needs a date field")
    base_columns = source.read(entry.table).columns
    day = f"to_date({qualify_column(entry, entry.date_field, base_columns)})"
    name = entry.date_field.rpartition(".")[2]
    output_names = list(output_columns(entry, base_columns))
    fields = entry.fields or tuple(output_names)
    backfill_entry = replace(
        entry,
        fields=(
            fields
            if name in map(str.lower, output_names)
            else (*fields, entry.date_field)
        ),
        filter=f"{day} BETWEEN DATE '{first_day}' AND DATE '{last_day}'",
        order="",
        limit=None,
    )
    return extract(backfill_entry, source, last_day).select(
        *output_names, F.to_date(name).alias("extract_day")
    )
