"""Detect and collapse periodic runs: word sequences that repeat consecutively in a text.

These runs come from broken generators, scraped menus and keyword stuffing, and models trained on
them learn to repeat themselves.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from nightload.llm.arrays import (
    Words,
    split_batches_by_size,
    combine_hashes,
    run_offsets,
    window_hashes,
    without_words,
)
from nightload.llm.corpus import text_or_empty
from nightload.llm.squares import find_runs

RESULT_SCHEMA = "n_words BIGINT, runs ARRAY<STRUCT<start: INT, length: INT, period: INT>>, text STRING"
RUN_LIST_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("start", "length", "period")])
)


def periodic_runs(min_words: int = 12, text_column: str = "text") -> Column:
    """Return a struct column of ``n_words``, ``runs`` and the ``text`` with each run collapsed.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``,
    a ``length`` of at least ``min_words``, and a minimal ``period`` that occurs at least twice in
    full. Runs are maximal, may overlap or nest, and are sorted by start, then period. Collapsing
    removes every word after the first period of any run, along with its trailing whitespace.

    Each row is processed independently on its full text, so there is no shuffle and duplicate rows
    get identical results. Other columns are ignored and empty input is supported. A null text is
    treated as empty and has no runs. A task needs about 0.5 KB of memory per word of its longest
    repetitive span.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")

    @F.arrow_udf(RESULT_SCHEMA)
    def detect_runs(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_find_and_collapse_runs(batch["text"], min_words) for batch in batches]
        )

    return detect_runs(text_or_empty(text_column))


def longest_run(runs: Column) -> Column:
    """Return the longest run, or null if there is none. Break ties by smallest start, then period."""
    ranked = F.transform(runs, lambda run: F.struct(-run["length"], run.alias("run")))
    return F.array_min(ranked)["run"]


def _find_and_collapse_runs(texts: pa.Array, min_words: int) -> pa.StructArray:
    words = Words.of(texts)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    doc_indices = words.owners
    offsets = words.offsets
    runs = [[] for _ in range(len(texts))]
    for span_start, span_end in _find_candidate_spans(word_ids, doc_indices, min_words):
        doc_index, span_runs = doc_indices[span_start], find_runs(
            word_ids[span_start:span_end].tolist()
        )
        span_offset = int(span_start - offsets[doc_index])
        runs[doc_index] += [
            (span_offset + start, length, period)
            for start, length, period in span_runs
            if length >= min_words
        ]
    spans_to_remove = (
        sorted((start + period, start + length) for start, length, period in doc_runs)
        for doc_runs in runs
    )
    collapsed_texts = pa.array(
        map(without_words, texts.cast(pa.binary()).to_pylist(), spans_to_remove),
        pa.binary(),
    )
    columns = [
        words.counts,
        pa.array(runs, RUN_LIST_TYPE),
        collapsed_texts.cast(pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "text"])


def _find_candidate_spans(
    word_ids: np.ndarray, doc_indices: np.ndarray, min_words: int
) -> Iterator[tuple[int, int]]:
    """Return the spans that ``find_runs`` must scan. Every run is fully contained in one of them.

    A run without its first period equals the run without its last. Each part covers at least half
    the run, so every word of the run is in a window of half ``min_words`` that occurs at least twice
    in the same text. Hash collisions can only make a span longer.
    """
    window_size = (min_words + 1) // 2
    hashes = window_hashes(
        combine_hashes(doc_indices.astype(np.uint64), word_ids.astype(np.uint64)),
        window_size,
    )
    sort_indices = np.argsort(hashes)
    hash_counts = np.diff(run_offsets(hashes[sort_indices]))
    duplicate_starts = sort_indices[np.repeat(hash_counts > 1, hash_counts)]
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(window_size):
        is_covered[duplicate_starts + offset] = True
    boundaries = run_offsets(is_covered, doc_indices)
    is_candidate = is_covered[boundaries[:-1]] & (np.diff(boundaries) >= min_words)
    return zip(boundaries[:-1][is_candidate], boundaries[1:][is_candidate])
