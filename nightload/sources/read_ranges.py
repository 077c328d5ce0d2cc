"""Partition a source table read into key ranges with roughly equal row counts.

Equal-width ranges send most rows through one connection when IDs are skewed. Instead, this module
queries the source for a key histogram and splits oversized bins until none remain. Only bin
statistics are fetched. Rows that share a hot key value, or null, are split by the next key column.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame

# A range deviates from its target row count by at most one bin.
BINS_PER_RANGE = 8
# Minimum number of sub-bins to split an oversized bin into.
MIN_SPLITS = 8
EVERY_ROW, NO_ROW = "1 = 1", "1 = 0"


def build_partition_predicates(
    run_query: Callable[[str], DataFrame],
    table: str,
    key_columns: Sequence[str],
    num_partitions: int,
) -> list[str]:
    """Build up to ``num_partitions`` disjoint standard SQL predicates covering every possible row.

    Args:
        run_query: Runs a query against the source.
        key_columns: Numeric, date or timestamp columns. Rows with equal keys share a partition.
    """
    total_rows = int(run_query(f"SELECT COUNT(*) AS row_count FROM {table}").first()[0])
    histogram = _Histogram(
        run_query,
        table,
        key_columns,
        math.ceil(total_rows / num_partitions / BINS_PER_RANGE),
    )
    starts, offset = {}, 0
    for first_key, row_count in histogram.bins() if total_rows else []:
        # Clamp the partition index, as the source may have gained rows since it was counted.
        starts.setdefault(
            min(
                (offset + row_count // 2) * num_partitions // total_rows,
                num_partitions - 1,
            ),
            first_key,
        )
        offset += row_count
    bounds = [
        NO_ROW,
        *(
            _less_than_predicate(key_columns, start)
            for start in list(starts.values())[1:]
        ),
        EVERY_ROW,
    ]
    return [f"NOT ({lower}) AND ({upper})" for lower, upper in pairwise(bounds)]


@dataclass(frozen=True)
class _Histogram:
    ask: Callable[[str], DataFrame]
    table: str
    key: Sequence[str]
    bin_rows: int

    def bins(self, prefix: tuple = ()) -> list[tuple[tuple, int]]:
        """Return each bin's first key and row count, in key order, for keys with this prefix."""
        edges, seen_edges = set(), set()
        while True:
            bin_stats = self._count(prefix, sorted(edges))
            new_edges = {
                edge for stats in bin_stats for edge in self._cuts(*stats)
            } - seen_edges
            if not new_edges:
                break
            seen_edges |= new_edges
            edges = new_edges | {
                min_value for min_value, _, _ in bin_stats if min_value is not None
            }
        bins = []
        for min_value, max_value, row_count in bin_stats:
            can_split = min_value == max_value and len(prefix) + 1 < len(self.key)
            should_split = can_split and row_count > self.bin_rows
            bins += (
                self.bins((*prefix, min_value))
                if should_split
                else [((*prefix, min_value), row_count)]
            )
        return bins

    def _count(self, prefix: tuple, edges: Sequence) -> list[tuple]:
        """Query the minimum, maximum and row count of each bin, with the null bin first."""
        column = self.key[len(prefix)]
        conditions = [
            f"{column} IS NULL",
            *(f"{column} < {_to_sql_literal(edge)}" for edge in edges),
        ]
        cases = " ".join(
            f"WHEN {condition} THEN {i}" for i, condition in enumerate(conditions)
        )
        prefix_filter = " AND ".join(
            [EVERY_ROW, *map(_equality_predicate, self.key, prefix)]
        )
        stats_df = self.ask(f"""
            SELECT bin_no, MIN(split_key) AS lowest, MAX(split_key) AS highest, COUNT(*) AS n
            FROM (SELECT {column} AS split_key, CASE {cases} ELSE {len(conditions)} END AS bin_no
                  FROM {self.table} WHERE {prefix_filter}) binned
            GROUP BY bin_no""")
        return [
            (low, high, int(row_count))
            for _, low, high, row_count in sorted(stats_df.collect())
        ]

    def _cuts(self, min_value, max_value, rows: int) -> list:
        if rows <= self.bin_rows or min_value == max_value:
            return []
        if not isinstance(min_value, int | float | Decimal | date):
            raise ValueError(
                f"{self.table} can only be split by numbers, dates and times"
            )
        num_splits = max(MIN_SPLITS, 2 * rows // self.bin_rows)
        width = max_value - min_value
        if isinstance(width, float | Decimal):
            return [max_value - width * i / num_splits for i in range(num_splits)]
        return [max_value - width * i // num_splits for i in range(num_splits)]


def _less_than_predicate(key_columns: Sequence[str], bound: tuple) -> str:
    """Build a predicate for keys sorting before ``bound``, nulls first. It never evaluates to NULL."""
    (column, *remaining_columns), (value, *remaining_values) = key_columns, bound
    conditions = (
        []
        if value is None
        else [f"{column} IS NULL", f"{column} < {_to_sql_literal(value)}"]
    )
    if remaining_values:
        conditions.append(
            f"{_equality_predicate(column, value)} AND ({_less_than_predicate(remaining_columns, remaining_values)})"
        )
    return " OR ".join(conditions) or NO_ROW


def _equality_predicate(column: str, value) -> str:
    return (
        f"{column} IS NULL" if value is None else f"{column} = {_to_sql_literal(value)}"
    )


def _to_sql_literal(value) -> str:
    if isinstance(value, date):
        return f"{'TIMESTAMP' if isinstance(value, datetime) else 'DATE'} '{value}'"
    return f"{value:f}" if isinstance(value, Decimal) else repr(value)
