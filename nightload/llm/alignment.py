"""Align the tokens produced by two vocabularies for the same texts.

Token alignment is needed to transfer labels, losses or teacher outputs between models. Corpus-wide
counts of linked ids also show which existing embedding should initialise a new token.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.llm.arrays import (
    split_batches_by_size,
    byte_lengths,
    compress,
    split_bytes,
    decompress,
    concat_bytes,
    list_lengths,
    sizes_to_offsets,
    segment_sums,
)
from nightload.llm.corpus import quote_identifier, text_or_empty
from nightload.llm.steps import CheckpointManager
from nightload.llm.vocabularies import Vocabulary, load_vocabulary
from nightload.sources.locations import Location

# Bytes of text per alignment batch. Alignment needs about 60 times this much memory.
ALIGN_BATCH_BYTES = 128 << 10
# Bytes of text per block, the unit of encoding and link counting.
BLOCK_BYTES = 1 << 20
# By default, Spark sends a task 64 MB of text per batch and keeps several copies off-heap.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)}
# A saved block is one row, about as large as its text, and Spark reads 4,096 at a time by default.
PARQUET_READER_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "4"}

LIST_COLUMNS = ["a_ids", "b_ids", "a_cuts", "b_cuts", "a_links", "b_links"]
ALIGNMENT_SCHEMA = ", ".join(
    ["doc_id BIGINT", *(f"{name} ARRAY<INT>" for name in LIST_COLUMNS)]
)
DOC_STATS_SCHEMA = """doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT,
           groups_sha256 STRING"""
# ``links`` is dictionary-encoded: each link is stored as an index into the block's ``pairs``.
BLOCK_SCHEMA = f"""docs ARRAY<STRUCT<{DOC_STATS_SCHEMA}>>, pairs ARRAY<STRUCT<a_id INT, b_id INT, links BIGINT>>,
            links BINARY"""
SCORED_SCHEMA = f"{DOC_STATS_SCHEMA}, n_best BIGINT, count_sum BIGINT"


def align_tokens(
    rows: DataFrame,
    a_file: str,
    b_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Prepend a space to each text, encode it with both vocabularies, and align the tokens.

    Token boundaries shared by both sides split the tokens into *groups*. A *link* connects two
    tokens whose byte ranges overlap. Special tokens are not added, and their strings are treated as
    ordinary text.

    A text has no tokens if it is null or empty, or fails to round-trip byte for byte through either
    vocabulary. Each row is aligned whole and independently, including duplicates and rows with a
    null id, so there is no shuffle. Other columns are ignored regardless of their names, and empty
    input produces no rows.

    Args:
        a_file: A byte-level ``tokenizers`` JSON file or a SentencePiece model; so is ``b_file``.

    Returns:
        Per row: ``doc_id``, and for each side the token ids (``a_ids``, ``b_ids``), the cumulative
        token count at the end of each group (``a_cuts``, ``b_cuts``), and the zero-based token
        index of each link (``a_links``, ``b_links``).
    """
    align = _aligner(rows.sparkSession, a_file, b_file)
    texts_df = _prepend_space(rows, id_column, text_column)
    return texts_df.mapInArrow(
        lambda batches: chain.from_iterable(align(batches)), ALIGNMENT_SCHEMA
    )


def _prepend_space(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return rows.select(
        F.col(quote_identifier(id_column)).cast("bigint").alias("doc_id"),
        F.concat(F.lit(" "), text_or_empty(text_column)).alias("text"),
    )


def _aligner(spark: SparkSession, a_file: str, b_file: str) -> Callable:
    """Build a task function that maps space-prefixed text batches to aligned batches per block."""
    files = [(path, Location(spark, path).read_bytes()) for path in (a_file, b_file)]
    broadcast = spark.sparkContext.broadcast({"files": files})

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[pa.RecordBatch]]:
        # Workers reuse broadcast values across tasks, which preserves the cache of encoded words.
        if "open" not in broadcast.value:
            broadcast.value["open"] = [
                load_vocabulary(*file) for file in broadcast.value["files"]
            ]
        for block in split_batches_by_size(batches, limit=BLOCK_BYTES):
            yield align_batch(block, *broadcast.value["open"])

    return align


def align_batch(
    batch: pa.RecordBatch, a: Vocabulary, b: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode a batch of space-prefixed texts and align them in smaller chunks."""
    for name, vocabulary in (("a_ids", a), ("b_ids", b)):
        ids, offsets = vocabulary.encode(batch["text"])
        batch = batch.append_column(
            name, pa.ListArray.from_arrays(offsets, ids.view(np.int32))
        )
    for chunk in split_batches_by_size([batch], limit=ALIGN_BATCH_BYTES):
        aligned = pa.record_batch({"doc_id": chunk["doc_id"], **_align(chunk, a, b)})
        yield aligned.select(["doc_id", *LIST_COLUMNS])


def _align(
    encoded: pa.RecordBatch, a: Vocabulary, b: Vocabulary
) -> dict[str, pa.Array]:
    """Align the concatenated texts, which is safe because both sides decode to the same bytes."""
    texts = encoded["text"]
    sides = [
        _Tokens.of(texts, encoded["a_ids"], a),
        _Tokens.of(texts, encoded["b_ids"], b),
    ]
    is_valid = (byte_lengths(texts) > 1) & sides[0].faithful & sides[1].faithful
    sides = [tokens.only(is_valid) for tokens in sides]
    ends = [np.cumsum(tokens.sizes, dtype=np.int32) for tokens in sides]
    boundaries = find_common_boundaries(*ends)
    *links, link_offsets = expand_links(*ends, *boundaries)

    group_offsets = np.searchsorted(boundaries[0], sides[0].offsets, "right")
    columns = {}
    for side, tokens, side_boundaries, side_links in zip(
        "ab", sides, boundaries, links
    ):
        columns[f"{side}_ids"] = pa.ListArray.from_arrays(tokens.offsets, tokens.ids)
        columns[f"{side}_cuts"] = tokens.per_text(side_boundaries, group_offsets)
        columns[f"{side}_links"] = tokens.per_text(
            side_links, link_offsets[group_offsets]
        )
    return columns


def find_common_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each side's cumulative token count at every shared token boundary.

    Builds a hash table from one side's end offsets to their indices and probes it with the other
    side's. Probing in order keeps the shared boundaries sorted.
    """
    index_in_b = pc.index_in(a_ends, value_set=pa.array(b_ends))
    index_in_a = np.flatnonzero(index_in_b.is_valid().to_numpy(False)).astype(np.int32)
    return index_in_a + 1, index_in_b.drop_null().to_numpy() + 1


def expand_links(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a_boundaries: np.ndarray,
    b_boundaries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both token indices of every link, and the offsets of each group's links.

    A group's first link connects its first tokens. Each token boundary inside the group belongs to
    only one side, and advances that side to form the next link. This takes linear time, even for a
    very long group.
    """
    link_counts = (
        np.diff(a_boundaries, prepend=0) + np.diff(b_boundaries, prepend=0) - 1
    )
    offsets = sizes_to_offsets(link_counts)
    inner_ends = [
        np.delete(a_ends, a_boundaries - 1),
        np.delete(b_ends, b_boundaries - 1),
    ]
    is_from_a = np.argsort(np.concatenate(inner_ends), kind="stable") < len(
        inner_ends[0]
    )
    a_advances, b_advances, is_continuation = np.ones((3, offsets[-1]), bool)
    is_continuation[offsets[:-1]] = False
    a_advances[is_continuation], b_advances[is_continuation] = is_from_a, ~is_from_a
    return (
        np.cumsum(a_advances, dtype=np.int32) - 1,
        np.cumsum(b_advances, dtype=np.int32) - 1,
        offsets,
    )


@dataclass(frozen=True)
class _Tokens:
    """Flattened tokens of several texts. ``faithful`` flags the texts that round-trip exactly."""

    ids: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    faithful: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, id_lists: pa.Array, vocabulary: Vocabulary
    ) -> "_Tokens":
        ids = id_lists.flatten().to_numpy()
        offsets = sizes_to_offsets(list_lengths(id_lists))
        token_bytes = vocabulary.token_bytes.take(ids)
        sizes = byte_lengths(token_bytes)
        decoded = split_bytes(
            concat_bytes(token_bytes), sizes_to_offsets(sizes)[offsets]
        )
        round_trips = pc.equal(decoded, texts.cast(pa.binary())).to_numpy(False)
        return cls(ids, sizes.astype(np.int32), offsets, round_trips)

    def only(self, text_mask: np.ndarray) -> "_Tokens":
        """Keep the tokens of the texts selected by ``text_mask``, leaving the others empty."""
        counts = np.diff(self.offsets)
        token_mask = np.repeat(text_mask, counts)
        return _Tokens(
            self.ids[token_mask],
            self.sizes[token_mask],
            sizes_to_offsets(counts * text_mask),
            text_mask,
        )

    def per_text(self, places: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Split flat token positions into one list per text, relative to its first token."""
        text_starts = np.repeat(self.offsets[:-1].astype(np.int32), np.diff(offsets))
        return pa.ListArray.from_arrays(offsets, places - text_starts)


@dataclass(frozen=True)
class LinkCounts:
    """Link counts aggregated over a corpus.

    Attributes:
        pairs: Each linked ``a_id`` and ``b_id``, its number of ``links``, and ``is_best``, which is
            true if no other ``a_id`` has more links to this ``b_id``. All ties count as best.
        documents: Per aligned row: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
            ``n_best`` (links belonging to best pairs), ``count_sum`` (the sum of its links'
            corpus-wide counts), and ``groups_sha256`` (the hash of its ids serialised like
            ``1,2|3;4|5,6``, or an empty string if it has no tokens).
    """

    pairs: DataFrame
    documents: DataFrame


def count_links(
    rows: DataFrame,
    a_file: str,
    b_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LinkCounts:
    """Align the rows as ``align_tokens`` does, and count the links for each pair of token ids.

    All rows are counted, including duplicates. The task that aligns a block also pre-aggregates its
    links, so a frequent pair is shuffled once per block, and each block is joined back to only its
    own pairs.
    """
    outputs = CheckpointManager(rows.sparkSession)
    align = _aligner(rows.sparkSession, a_file, b_file)
    texts_df = _prepend_space(rows, id_column, text_column)
    with CheckpointManager(rows.sparkSession) as checkpoints:
        blocks_df = texts_df.mapInArrow(
            lambda batches: map(_block, align(batches)), BLOCK_SCHEMA
        )
        blocks_df = blocks_df.withColumn("block", F.monotonically_increasing_id())
        blocks_df = checkpoints.save(blocks_df, ARROW_BATCH_CONF)
        block_pairs_df = blocks_df.selectExpr("block", "posexplode(pairs)").select(
            "block", "pos", "col.*"
        )
        totals_df = block_pairs_df.groupBy("a_id", "b_id").agg(
            F.expr("sum(links) AS links")
        )
        totals_df = checkpoints.save(totals_df, PARQUET_READER_CONF)
        max_links_df = checkpoints.save(
            totals_df.groupBy("b_id").agg(F.expr("max(links) AS highest"))
        )
        pairs_df = totals_df.join(max_links_df, "b_id")
        pairs_df = outputs.save(
            pairs_df.selectExpr("a_id", "b_id", "links", "links = highest AS is_best")
        )
        counts_df = block_pairs_df.drop("links").join(pairs_df, ["a_id", "b_id"])
        counts_df = counts_df.selectExpr("block AS used_in", "pos", "links", "is_best")
        cogrouped = (
            blocks_df.drop("pairs")
            .groupBy("block")
            .cogroup(counts_df.groupBy("used_in"))
        )
        return LinkCounts(
            pairs_df,
            outputs.save(
                cogrouped.applyInArrow(_score_block, SCORED_SCHEMA), PARQUET_READER_CONF
            ),
        )


def _block(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Build one ``BLOCK_SCHEMA`` row from a block's aligned rows, consuming one batch at a time."""
    doc_stats, packed_links = zip(
        *((_compute_doc_stats(batch), _pack_link_ids(batch)) for batch in batches)
    )
    encoded = pa.array(np.concatenate(packed_links)).dictionary_encode()
    pairs = encoded.dictionary.to_numpy()
    links = encoded.indices.to_numpy()
    pair_counts = {
        "a_id": (pairs >> 32).astype(np.int32),
        "b_id": pairs.astype(np.int32),
        "links": np.bincount(links),
    }
    return pa.record_batch(
        {
            "docs": _to_singleton_list(pa.concat_batches(doc_stats)),
            "pairs": _to_singleton_list(pa.record_batch(pair_counts)),
            "links": [compress(links)],
        }
    )


def _compute_doc_stats(batch: pa.RecordBatch) -> pa.RecordBatch:
    source_columns = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_cuts",
        "n_links": "a_links",
    }
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            **{
                name: list_lengths(batch[column])
                for name, column in source_columns.items()
            },
            "groups_sha256": _group_digests(batch),
        }
    )


def _pack_link_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Pack each link's two token ids into the high and low 32 bits of an int64."""
    a_ids, b_ids = (batch[f"{side}_ids"].flatten().to_numpy() for side in "ab")
    high_bits = a_ids[_batch_positions(batch, "a", "links")].astype(np.int64) << 32
    return high_bits | b_ids[_batch_positions(batch, "b", "links")]


def _to_singleton_list(rows: pa.RecordBatch) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(rows)], rows.to_struct_array())


def _batch_positions(batch: pa.RecordBatch, side: str, kind: str) -> np.ndarray:
    """Return one side's ``cuts`` or ``links`` as positions relative to the batch's first token."""
    positions = batch[f"{side}_{kind}"]
    text_starts = sizes_to_offsets(list_lengths(batch[f"{side}_ids"]))[:-1]
    return positions.flatten().to_numpy() + np.repeat(
        text_starts, list_lengths(positions)
    )


def _group_digests(batch: pa.RecordBatch) -> list[str]:
    """Serialise the groups as delimited token ids and return a SHA-256 digest for each text."""
    a_ids, b_ids = (batch[f"{side}_ids"].flatten().to_numpy() for side in "ab")
    a_boundaries, b_boundaries = (
        np.append(0, _batch_positions(batch, side, "cuts")) for side in "ab"
    )
    delimiters = ",|;"
    ids = np.empty(len(a_ids) + len(b_ids), np.int32)
    ids[np.arange(len(a_ids)) + np.repeat(b_boundaries[:-1], np.diff(a_boundaries))] = (
        a_ids
    )
    ids[np.arange(len(b_ids)) + np.repeat(a_boundaries[1:], np.diff(b_boundaries))] = (
        b_ids
    )
    delimiter_indices = np.full(len(ids), delimiters.index(","), np.int32)
    delimiter_indices[a_boundaries[1:] + b_boundaries[:-1] - 1] = delimiters.index("|")
    delimiter_indices[a_boundaries[1:] + b_boundaries[1:] - 1] = delimiters.index(";")

    id_count = 1 << int(ids.max(initial=0)).bit_length()
    formatted_ids = _format_ids(id_count, delimiters).take(
        delimiter_indices * id_count + ids
    )
    token_offsets = sizes_to_offsets(
        list_lengths(batch["a_ids"]) + list_lengths(batch["b_ids"])
    )
    data = concat_bytes(formatted_ids)
    text_offsets = sizes_to_offsets(byte_lengths(formatted_ids))[token_offsets]
    return [
        hashlib.sha256(data[start : end - 1]).hexdigest() if end > start else ""
        for start, end in pairwise(text_offsets)
    ]


@cache
def _format_ids(id_count: int, marks: str) -> pa.Array:
    """Build a lookup table of every decimal id followed by each delimiter, ordered by delimiter."""
    id_strings = pa.array(np.arange(id_count)).cast(pa.string())
    return pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, delimiter, "") for delimiter in marks]
    )


def _score_block(block: pa.Table, pairs: pa.Table) -> pa.Table:
    """Score one block's documents using the corpus-wide counts of its pairs."""
    docs = pa.Table.from_struct_array(block["docs"][0].values)
    links = decompress(block["links"][0].as_py())
    pairs = pairs.sort_by("pos")
    offsets = sizes_to_offsets(docs["n_links"].to_numpy())
    for name, column in (("n_best", "is_best"), ("count_sum", "links")):
        values = pairs[column].to_numpy()[links]
        docs = docs.append_column(name, pa.array(segment_sums(values, offsets)))
    return docs
