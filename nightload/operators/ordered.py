"""Row numbering and sliding windows that never sort a whole table, or a hot key, in one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightload.operators.joins import null_safe_join
from nightload.sources.scratch import Scratch

OrderBy = Sequence[Column | str]

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33
BLOCK_ROWS = 1_000_000
SKEW_BUCKETS = 1024


def assign_consecutive_ids(
    rows: DataFrame,
    order_by: OrderBy,
    id_column: str,
    start: int = 1,
    scratch: Scratch | None = None,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Return the ``keep`` columns with consecutive IDs from ``start`` in the given order.

    After a distributed sort, each row's offset within its range partition is added to the sizes of
    the preceding partitions. The sorted rows are checkpointed first, so a lost executor can't shift
    partition boundaries between counting and numbering. One count per partition is collected.
    """
    scratch = scratch or Scratch(rows.sparkSession)
    sorted_rows = rows.orderBy(*order_by)
    indexed = scratch.save(
        sorted_rows.select(*keep, F.monotonically_increasing_id().alias(id_column))
    )
    partition_id = f"int(shiftright({id_column}, {ROW_OFFSET_BITS}))"
    row_offset = f"({id_column} & {2**ROW_OFFSET_BITS - 1})"
    sizes = dict(indexed.groupBy(F.expr(partition_id)).count().collect())
    first_ids = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    partition_offsets = ", ".join(f"{first_id}L" for first_id in first_ids)
    return indexed.withColumn(
        id_column, F.expr(f"array({partition_offsets})[{partition_id}] + {row_offset}")
    )


def assign_consecutive_ids_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: OrderBy,
    id_column: str,
    scratch: Scratch | None = None,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Number each key's rows from 1, even for hot keys. ``keep`` must include the keys."""
    scratch = scratch or Scratch(rows.sparkSession)
    numbered = assign_consecutive_ids(
        rows, [*keys, *order_by], id_column, scratch=scratch, keep=keep
    )
    first_ids = scratch.save(
        numbered.groupBy(*keys).agg(F.min(id_column).alias("_first"))
    )
    joined = null_safe_join(numbered, first_ids, keys, "inner")
    return joined.withColumn(id_column, F.expr(f"{id_column} - _first + 1")).drop(
        "_first"
    )


def has_hot_key(
    rows: DataFrame, keys: Sequence[str], excess_rows: int = BLOCK_ROWS
) -> bool:
    """Return whether any key's hash bucket exceeds twice the mean size plus ``excess_rows``.

    Keys are counted in a fixed number of buckets, so this scans only the key columns and shuffles
    very little data.
    """
    buckets = rows.groupBy(F.pmod(F.xxhash64(*keys), F.lit(SKEW_BUCKETS))).count()
    sizes = [size for _, size in buckets.collect()]
    return max(sizes, default=0) > 2 * sum(sizes) / SKEW_BUCKETS + excess_rows


class KeyWindows:
    """Per-key window functions that tolerate data skew.

    ``rows`` is checked once for a hot key. If there is none, ordinary windows are used. Otherwise,
    the table is sorted globally and split into blocks that overlap by the window's maximum offset.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
    ):
        self.keys = list(keys)
        self.block_rows = block_rows
        self.split = has_hot_key(rows, keys, block_rows)

    def number(self, rows: DataFrame, order_by: OrderBy, id_column: str) -> DataFrame:
        """Number each key's rows from 1."""
        if self.split:
            return assign_consecutive_ids_per_key(rows, self.keys, order_by, id_column)
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        return rows.withColumn(id_column, F.row_number().over(window).cast("bigint"))

    def slide(
        self,
        rows: DataFrame,
        order_by: OrderBy,
        max_offset: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window columns that look at most ``max_offset`` rows back or ahead within a key."""
        if not self.split:
            return rows.withColumns(
                build_columns(Window.partitionBy(*self.keys).orderBy(*order_by))
            )
        block_size = max(self.block_rows, max_offset)
        numbered = assign_consecutive_ids(
            rows, [*self.keys, *order_by], "_place", start=max_offset
        )
        block_ids_sql = f"sequence((_place - {max_offset}) div {block_size}, (_place + {max_offset}) div {block_size})"
        return (
            numbered.withColumn("_block", F.explode(F.expr(block_ids_sql)))
            .withColumns(
                build_columns(
                    Window.partitionBy("_block", *self.keys).orderBy("_place")
                )
            )
            .filter(f"_block = _place div {block_size}")
            .drop("_place", "_block")
        )
