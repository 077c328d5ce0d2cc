"""Find passages duplicated across documents by prefix doubling over word windows.

A window can only be repeated if both of its halves are. All windows of a few words are therefore
counted first, and two adjacent windows are joined into a candidate of twice the length only if both
are repeated. This continues until no candidates remain. A window's fingerprint (its ``name`` field)
is a hash of its halves' fingerprints, as in Karp, Miller and Rosenberg (1972), so only the first
level needs the text.

Windows are shuffled in serialized blocks: by fingerprint for comparison, and by document for
joining. Each batch marks its own duplicates before the shuffle to limit skew, so a passage found in
a third of all documents reaches its fingerprint's bucket once per batch, not once per document.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.llm import parcels
from nightload.llm.arrays import (
    BATCH_BYTES,
    Words,
    split_batches_by_size,
    combine_hashes,
    hash_values,
    run_offsets,
    window_hashes,
    without_words,
)
from nightload.llm.corpus import documents
from nightload.llm.parcels import Records, ShuffleRouter
from nightload.llm.steps import CheckpointManager
from nightload.operators.merges import union_by_name

SEED_WORDS = 4
# The first level has a window for every word, so it is sharded by fingerprint and shuffled in this
# many sequential passes. Each pass scans the text but only needs disk space for its own shard.
SEED_PASSES = 2

# Window states: no duplicate seen yet, also in another document, also in an earlier document.
ALONE, SHARED, LATER = 0, 1, 2
# ``half`` is the first half's fingerprint. It widens the key to 128 bits for the final comparison.
WINDOW_DTYPES = {
    "name": np.uint64,
    "doc": np.int64,
    "start": np.int32,
    "state": np.uint8,
    "half": np.uint64,
}
WINDOW = ["name", "doc", "start", "state"]
PLACE = ["doc", "start"]

SPAN_LIST_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeated_passages(
    rows: DataFrame,
    min_words: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages of at least ``min_words`` that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Passages are matched against the
    original input, and repeats within one document are ignored. Doubling stops at ``min_words``,
    using overlapping halves if necessary, since longer windows would cover no additional words.

    Null text is treated as empty, and text shorter than a window is unchanged. Rows with a null id
    are dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are
    ignored regardless of their names, and empty input produces no rows.

    Returns:
        One row per document: ``doc_id``, ``n_words``, the ``removed`` word spans (zero-based, end
        exclusive), and the ``text`` without those words and their trailing whitespace.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    spark = rows.sparkSession
    texts = documents(rows, id_column, text_column)
    removed = spark.range(0).selectExpr(
        "id AS doc_id", f"CAST(NULL AS {SPAN_LIST_TYPE}) AS removed"
    )
    for length, repeated in _repeated_windows_by_length(texts, min_words):
        if length == min_words:
            spans = repeated.groupBy("bucket").applyInArrow(
                lambda bucket: _merge_spans(bucket, min_words), removed.schema
            )
            removed = CheckpointManager(spark).save(spans)
    # Force a sort-merge join: the spans grow with the corpus, so they must not be broadcast.
    return (
        texts.join(removed.hint("merge"), "doc_id", "left")
        .withColumn("removed", F.expr("coalesce(removed, array())"))
        .mapInArrow(
            _remove_spans,
            f"doc_id BIGINT, n_words BIGINT, removed {SPAN_LIST_TYPE}, text STRING",
        )
    )


def longest_shared_windows(
    rows: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Find each document's longest shared window by doubling until no window is repeated.

    The window length distinguishes quotations from wholesale copying.

    Returns:
        The ``doc_id`` of each document that shares four consecutive words with another, and the
        ``n_words`` of its longest shared window. Its longest shared passage is under twice that.
    """
    spark = rows.sparkSession
    checkpoints = CheckpointManager(rows.sparkSession)
    match_lengths = spark.range(0).selectExpr("id AS doc_id", "id AS n_words")
    for length, repeated in _repeated_windows_by_length(
        documents(rows, id_column, text_column), None
    ):
        doc_ids = repeated.groupBy("bucket").applyInArrow(
            _distinct_doc_ids, "doc_id BIGINT"
        )
        match_lengths = match_lengths.union(
            checkpoints.save(doc_ids).withColumn("n_words", F.lit(length))
        )
    return match_lengths.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))


def _repeated_windows_by_length(
    texts: DataFrame, max_length: int | None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with its repeated windows, serialized and bucketed by document.

    Each DataFrame is only valid until the iterator advances. At ``max_length``, it contains only
    the positions of windows that also occur in an earlier document.
    """
    spark = texts.sparkSession
    text_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        text_bytes // BATCH_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    lengths = (min(SEED_WORDS << level, max_length or np.inf) for level in count())
    route = _build_router(WINDOW, buckets)
    seed_fn = partial(
        _seed_windows, length=min(SEED_WORDS, max_length or SEED_WORDS), route=route
    )
    shards = [
        route.deliver(texts.mapInArrow(partial(seed_fn, share=shard_id), route.schema))
        for shard_id in range(SEED_PASSES)
    ]
    with ExitStack() as cleanup_stack:
        for length, next_length in pairwise(lengths):
            checkpoints = CheckpointManager(spark)
            matches = [
                checkpoints.save(
                    _find_repeated_windows(shard, buckets, length == max_length)
                )
                for shard in shards
            ]
            cleanup_stack.close()
            cleanup_stack.enter_context(checkpoints)
            if (repeated := union_by_name(matches)).isEmpty():
                return
            yield length, repeated
            if length == max_length:
                return
            shards = [
                _extend_windows(
                    repeated, next_length - length, buckets, next_length == max_length
                )
            ]


def _build_router(columns: Iterable[str], buckets: int) -> ShuffleRouter:
    return ShuffleRouter({name: WINDOW_DTYPES[name] for name in columns}, buckets)


def _find_repeated_windows(
    candidates: DataFrame, buckets: int, is_last: bool
) -> DataFrame:
    def select_repeated(bucket: pa.Table) -> pa.Table:
        windows = parcels.deserialize_records(bucket, WINDOW_DTYPES)
        _mark_duplicate_windows(windows)
        is_repeated = windows["state"] >= (LATER if is_last else SHARED)
        windows = {name: windows[name][is_repeated] for name in route.types}
        return pa.table(route.wrap(windows, _document_hashes(windows)))

    route = _build_router(PLACE if is_last else ["name", *PLACE], buckets)
    return route.deliver(
        candidates.groupBy("bucket").applyInArrow(select_repeated, route.schema)
    )


def _extend_windows(
    repeated: DataFrame, step: int, buckets: int, is_last: bool
) -> DataFrame:
    """Join each repeated window with the repeated window starting ``step`` words later, if any."""

    def extend(bucket: pa.Table) -> pa.Table:
        windows, positions = _sort_by_position(
            parcels.deserialize_records(bucket, WINDOW_DTYPES)
        )
        right_indices = np.minimum(
            np.searchsorted(positions, positions + step), len(positions) - 1
        )
        has_match = positions[right_indices] == positions + step
        extended = parcels.select(windows, has_match)
        if is_last:
            extended["half"] = extended["name"]
        extended["name"] = combine_hashes(
            extended["name"], windows["name"][right_indices[has_match]]
        )
        return pa.table(_partition_by_hash(extended, route))

    route = _build_router([*WINDOW, "half"] if is_last else WINDOW, buckets)
    return route.deliver(repeated.groupBy("bucket").applyInArrow(extend, route.schema))


def _seed_windows(
    batches: Iterable[pa.RecordBatch], length: int, route: ShuffleRouter, share: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        words = Words.of(batch["text"])
        hashes = window_hashes(hash_values(words.values), length)
        positions = np.flatnonzero(
            (hashes >> np.uint64(48)).astype(np.uint16) % SEED_PASSES == share
        )
        doc_indices = words.owners[positions]
        starts = (positions - words.offsets[doc_indices]).astype(np.int32)
        doc_ids = batch["doc_id"].to_numpy()[doc_indices]
        in_bounds = starts + length <= words.counts[doc_indices]
        windows = {"name": hashes[positions], "doc": doc_ids, "start": starts}
        yield _partition_by_hash(parcels.select(windows, in_bounds), route)


def _partition_by_hash(windows: Records, route: ShuffleRouter) -> pa.RecordBatch:
    """Bucket a batch's windows by fingerprint.

    Windows already marked ``LATER`` need no further comparison, so their keys are salted.
    """
    windows["state"] = np.full(len(windows["name"]), ALONE, np.uint8)
    _mark_duplicate_windows(windows)
    hashes = windows["name"].copy()
    is_duplicate = windows["state"] == LATER
    hashes[is_duplicate] = combine_hashes(
        windows["doc"][is_duplicate].view(np.uint64), hashes[is_duplicate]
    )
    return route.wrap(windows, hashes)


def _mark_duplicate_windows(windows: Records) -> None:
    """Update each window's state in place based on its duplicates within ``windows``.

    States only increase, so this is safe to run on any subset of the windows.
    """
    order = np.argsort(windows["name"])
    sizes = np.diff(run_offsets(windows["name"][order]))
    order = order[np.repeat(sizes > 1, sizes)]
    keys = [windows[key][order] for key in ("half", "name") if key in windows]
    offsets = run_offsets(*keys)
    if len(offsets) - 1 > np.count_nonzero(sizes > 1):
        # Hash collision: also sort by ``half`` to separate distinct windows.
        key_order = np.lexsort(keys)
        order, offsets = order[key_order], run_offsets(
            *(key[key_order] for key in keys)
        )
    doc_ids, sizes = windows["doc"][order], np.diff(offsets)
    min_ids, max_ids = (
        np.repeat(ufunc.reduceat(doc_ids, offsets[:-1]), sizes)
        for ufunc in (np.minimum, np.maximum)
    )
    new_states = np.select(
        [doc_ids > min_ids, doc_ids < max_ids], [LATER, SHARED], ALONE
    )
    windows["state"][order] = np.maximum(windows["state"][order], new_states)


def _document_hashes(windows: Records) -> np.ndarray:
    return combine_hashes(windows["doc"].view(np.uint64), np.uint64(0))


def _sort_by_position(windows: Records) -> tuple[Records, np.ndarray]:
    """Return the windows sorted by (document, start), along with their integer sort keys."""
    offsets = run_offsets(windows["doc"])
    _, ranks = np.unique(windows["doc"][offsets[:-1]], return_inverse=True)
    positions = (np.repeat(ranks, np.diff(offsets)) << 32) + windows["start"]
    order = np.argsort(positions)
    return parcels.select(windows, order), positions[order]


def _distinct_doc_ids(bucket: pa.Table) -> pa.Table:
    return pa.table(
        {"doc_id": np.unique(parcels.deserialize_records(bucket, WINDOW_DTYPES)["doc"])}
    )


def _merge_spans(bucket: pa.Table, length: int) -> pa.Table:
    """Merge overlapping or adjacent windows into a list of spans per document."""
    windows, positions = _sort_by_position(
        parcels.deserialize_records(bucket, WINDOW_DTYPES)
    )
    offsets = run_offsets(np.cumsum(np.diff(positions, prepend=positions[0]) > length))
    starts = windows["start"][offsets[:-1]]
    ends = windows["start"][offsets[1:] - 1] + length
    doc_ids = windows["doc"][offsets[:-1]]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    doc_offsets = run_offsets(doc_ids)
    return pa.table(
        {
            "doc_id": doc_ids[doc_offsets[:-1]],
            "removed": pa.ListArray.from_arrays(doc_offsets, spans),
        }
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        spans = (
            [(s["start"], s["end"]) for s in doc_spans]
            for doc_spans in batch["removed"].to_pylist()
        )
        cleaned_texts = pa.array(map(without_words, texts, spans), pa.binary())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": Words.of(batch["text"]).counts,
                "removed": batch["removed"],
                "text": cleaned_texts.cast(pa.string()),
            }
        )
