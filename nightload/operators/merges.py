"""Merge incoming rows into stored rows by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def has_null(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def max_row_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_by``.

    The remaining columns break ties in schema order, and nulls sort lowest. Uses an aggregation
    rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    sort_columns = [*order_by, *(c for c in rows.columns if c not in (*key, *order_by))]
    if not sort_columns:
        return rows.distinct()
    max_rows = rows.groupBy(*key).agg(F.max(F.struct(*sort_columns)).alias("_winner"))
    return max_rows.selectExpr(
        *(f"`{c}`" if c in key else f"_winner.`{c}`" for c in rows.columns)
    )


def replace_groups(
    target: DataFrame, group_keys: DataFrame, rows: DataFrame
) -> DataFrame:
    """Drop the target rows that match ``group_keys``, then append ``rows``.

    ``group_keys`` contains only the join columns. A group with no new rows ends up empty.
    """
    retained = target.join(group_keys, group_keys.columns, "left_anti").select(
        *target.columns
    )
    return union_by_name([retained, rows])


def upsert(
    target: DataFrame, incoming: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert the greatest incoming row per key, replacing all target rows with that key."""
    deduplicated = max_row_per_key(incoming, key, order_by)
    return replace_groups(target, deduplicated.select(*key), deduplicated)
