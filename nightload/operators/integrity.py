"""Integrity checks for constraints that a database would enforce but Parquet doesn't."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.functions.totals import MONEY_TYPE, coalesce_zero
from nightload.operators.merges import has_null


def find_key_violations(
    rows: DataFrame, key: Sequence[str], primary: bool = True
) -> DataFrame:
    """Return the values that violate a key constraint, with their ``problem`` and ``row_count``.

    A primary key allows neither duplicates nor nulls. A unique key ignores rows with a null in any
    key column.
    """
    if not primary:
        rows = rows.filter(~has_null(key))
    key_counts = rows.groupBy(*key).agg(F.expr("count(*) AS row_count"))
    problem = F.when(has_null(key), "null_key").when(
        F.expr("row_count > 1"), "duplicate"
    )
    return key_counts.select(*key, problem.alias("problem"), "row_count").filter(
        "problem IS NOT NULL"
    )


def find_orphans(
    children: DataFrame, parents: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the foreign keys that are null or have no parent, with their row count as ``orphans``.

    Uses a union and a single aggregation, which can spill to disk. With a join, Spark
    underestimates the size of a wide table's keys and broadcasts them.
    """
    foreign_keys = children.select(*on, F.lit(False).alias("_is_parent"))
    parent_keys = parents.filter(~has_null(on)).select(
        *on, F.lit(True).alias("_is_parent")
    )
    return (
        foreign_keys.union(parent_keys)
        .groupBy(*on)
        .agg(F.expr("count(*) AS orphans"), F.expr("any(_is_parent) AS _has_parent"))
        .filter("NOT _has_parent")
        .to(foreign_keys.select(*on, F.expr("0L AS orphans")).schema.toNullable())
    )


def find_unreconciled_tickets(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the tickets with no lines, no total, or a total that isn't the sum of their lines."""
    line_totals = lines.groupBy("ticket_id").agg(
        F.expr("count(*) AS line_count"), F.expr("sum(net_amount) AS lines_amount")
    )
    problem_sql = """CASE WHEN line_count IS NULL THEN 'no_lines'
                      WHEN net_amount IS NULL THEN 'no_amount'
                      WHEN net_amount <> coalesce(lines_amount, 0) THEN 'mismatch' END"""
    return (
        headers.join(line_totals, "ticket_id", "left")
        .select(
            "ticket_id",
            "service_id",
            F.expr(f"{problem_sql} AS problem"),
            coalesce_zero("line_count").alias("line_count"),
            F.expr("net_amount AS header_amount"),
            coalesce_zero("lines_amount", MONEY_TYPE).alias("lines_amount"),
        )
        .filter("problem IS NOT NULL")
    )
