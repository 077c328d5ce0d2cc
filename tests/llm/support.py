"""Helpers for small test corpora and reference implementations. All test texts are synthetic."""

import hashlib
import random
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import make_df

# The operators' internal and output column names, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    "id row size hash bucket node score kept removed count words before `a.b`".split()
)


def make_corpus(
    spark: SparkSession, *rows: tuple, columns: str = "doc_id BIGINT, text STRING"
):
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_cols = (f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    return make_df(spark, columns, *rows).repartition(3).selectExpr("*", *extra_cols)


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by ``df``'s first column, which must be unique."""
    rows: list[Row] = df.collect()
    values_by_id = {row[0]: tuple(row[column] for column in columns) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def reference_components(adjacency: Mapping[int, set[int]]) -> dict[int, int]:
    """Map each node to the smallest id in its connected component."""
    roots = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return roots


def reference_periodic_runs(
    words: Sequence, min_words: int = 2
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by checking every period at every position."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_size = len(list(group))
            if is_match and group_size + period >= max(min_words, 2 * period):
                periods.setdefault((start, group_size + period), period)
            start += group_size
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def reference_run_report(words: Sequence[str]) -> tuple:
    """Return a document's expected row in the periodic runs report, excluding its id."""
    runs = reference_periodic_runs(words, 12)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    stats = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    deduped = " ".join(word for i, word in enumerate(words) if i not in dropped)
    return (
        len(runs),
        *stats,
        *(hashlib.sha256(t.encode()).hexdigest() for t in (runs_csv, deduped)),
    )
