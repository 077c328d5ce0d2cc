"""Pack tokenised documents into training sequences without changing their order."""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.llm.arrays import (
    split_batches_by_size,
    byte_lengths,
    split_bytes,
    concat_bytes,
    sizes_to_offsets,
    run_offsets,
)
from nightload.llm.corpus import quote_identifier, text_or_empty
from nightload.llm.prefix_sums import with_prefix_sum
from nightload.llm.steps import CheckpointManager
from nightload.llm.tokens import Encoder
from nightload.sources.locations import Location

SEQUENCE_BITS = 32
TOKENISED_SCHEMA = """shard BIGINT, doc_id BIGINT, earlier_copies BIGINT, id_bytes INT, ids BINARY,
               sentences BINARY"""
PIECE_SCHEMA = """doc_id BIGINT, copy_no BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT,
            sequence_id BIGINT, offset BIGINT, ids BINARY"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and penalties for splitting a document, measured in padding tokens.

    Attributes:
        length: Number of tokens per sequence.
        end_id: Token id appended to every document.
        sentence_penalty: Cost of a cut between two sentences.
        forced_penalty: Cost of a cut inside a sentence.
        forced_step: Number of tokens between candidate cuts in a long sentence.
        shard_bytes: Target bytes of text per shard. Each shard ends in one partial sequence.
    """

    length: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    forced_penalty: int = 48
    forced_step: int = 32
    shard_bytes: int = 1 << 20

    def __post_init__(self):
        if min(self.length, self.forced_step, self.shard_bytes) < 1:
            raise ValueError(f"impossible settings: {self}")


def pack(
    rows: DataFrame,
    tokenizer_file: str,
    settings: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Concatenate tokenised documents in id order and split them into sequences at minimum cost.

    The cost is the padding plus a penalty for every cut inside a document. The corpus is divided
    into shards of consecutive ids, and each shard is packed optimally. Shard boundaries depend only
    on text sizes, so the result is independent of input partitioning.

    A null or empty text produces only the end token, and a long text spans as many sequences as
    needed. Rows with duplicate ids, as in a multi-epoch mix, are all packed: each shard places all
    first copies, then all second copies, to keep duplicates apart. An id whose duplicates exceed
    the shard size is spread across several shards. Rows with a null id are dropped, other columns
    are ignored, and empty input produces empty output.

    Args:
        tokenizer_file: Path to the JSON file of a ``tokenizers`` vocabulary.

    Returns:
        One row per document piece: ``doc_id``, a zero-based ``copy_no``, the piece's ``start`` and
        ``length`` within the document's ``doc_tokens`` tokens, a monotonically increasing
        ``sequence_id``, the ``offset`` in that sequence, and the token ``ids`` as little-endian
        32-bit integers.
    """
    spark = rows.sparkSession
    texts = rows.select(
        F.col(quote_identifier(id_column)).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    ).filter("doc_id IS NOT NULL")
    texts = _assign_shards(texts, settings.shard_bytes)
    tokenizer = spark.sparkContext.broadcast(
        {"json": Location(spark, tokenizer_file).read_text()}
    )

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        encoder = tokenizer.value.setdefault(
            "encoder", Encoder(tokenizer.value["json"])
        )
        return _tokenise(batches, encoder, settings.end_id)

    shards = texts.mapInArrow(tokenise, TOKENISED_SCHEMA).groupBy("shard")
    return shards.applyInArrow(lambda shard: _pack_shard(shard, settings), PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Return each ``sequence_id`` with its ``n_tokens`` and its ``ids`` padded to ``length``."""
    concatenated_ids = F.expr(
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
        )
        .select("sequence_id", "n_tokens", padded_ids.alias("ids"))
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the minimum-cost cuts from the first position to the last, at most ``length`` apart.

    A sequence from i to j costs ``length - (positions[j] - positions[i]) + penalties[j]``. The best
    predecessor of j is therefore the i within ``length`` that minimises cumulative cost plus
    position. That window only slides forward, so a monotonic queue gives its minimum in amortised
    constant time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > length:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += length + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    cuts = [len(positions) - 1]
    while cuts[-1]:
        cuts.append(predecessors[cuts[-1]])
    return [positions[cut] for cut in reversed(cuts)]


def _assign_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a ``shard`` column: the starting byte offset of each id divided by ``shard_bytes``.

    Hot ids, whose duplicates exceed the shard size, are spread across several shards. For their
    rows, ``earlier_copies`` counts the copies in preceding shards.
    """
    text_size = F.octet_length("text") + 1
    output_checkpoints = CheckpointManager(texts.sparkSession)
    with CheckpointManager(texts.sparkSession) as checkpoints:
        aggregations = F.sum(text_size).alias("size"), (
            F.sum(text_size) - F.max(text_size) > shard_bytes
        ).alias("hot")
        sizes = checkpoints.save(texts.groupBy("doc_id").agg(*aggregations))
        doc_offsets = output_checkpoints.save(
            with_prefix_sum(sizes, [], ["doc_id"], "size", checkpoints)
        )
        shards = doc_offsets.filter("NOT hot").selectExpr(
            "doc_id", f"before div {shard_bytes} AS shard"
        )
        regular_rows = texts.join(shards, "doc_id").selectExpr(
            "*", "0L AS earlier_copies"
        )
        hot_ids = doc_offsets.filter("hot").selectExpr("doc_id", "before AS origin")
        if hot_ids.isEmpty():
            return regular_rows
        hot_rows = _shard_repeated_ids(
            texts.join(hot_ids, "doc_id"), shard_bytes, checkpoints
        )
        return regular_rows.unionByName(output_checkpoints.save(hot_rows))


def _shard_repeated_ids(
    duplicates: DataFrame, shard_bytes: int, checkpoints: CheckpointManager
) -> DataFrame:
    """Assign each id's rows to shards by cumulative byte offset, starting from its ``origin``.

    Identical rows are interchangeable, so the tie-breaker does not affect the result.
    """
    duplicates = checkpoints.save(
        duplicates.withColumn("tie", F.monotonically_increasing_id())
    )
    sizes = duplicates.selectExpr(
        "doc_id",
        "origin",
        "tie",
        "sha2(text, 256) AS digest",
        "octet_length(text) + 1 AS size",
    )
    assignments = with_prefix_sum(
        sizes, ["doc_id"], ["digest", "tie"], "size", checkpoints
    )
    shard_expr = f"(origin + before) div {shard_bytes} AS shard"
    assignments = checkpoints.save(assignments.selectExpr("doc_id", "tie", shard_expr))
    running_count = F.sum("count").over(Window.partitionBy("doc_id").orderBy("shard"))
    counts = assignments.groupBy("doc_id", "shard").count()
    earlier_copies = counts.select(
        "doc_id", "shard", (running_count - F.col("count")).alias("earlier_copies")
    )
    return (
        assignments.join(checkpoints.save(earlier_copies), ["doc_id", "shard"])
        .join(duplicates.select("tie", "text").hint("merge"), "tie")
        .drop("tie")
    )


def _tokenise(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shard, token ids (in the smallest dtype) and sentence start offsets."""
    token_dtype = np.min_scalar_type(
        max(encoder.tokenizer.get_vocab_size() - 1, end_id)
    )
    for batch in split_batches_by_size(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        sentence_starts = encoder.sentence_starts(token_ids)
        sentence_starts = sentence_starts[~np.isin(sentence_starts, offsets)]
        doc_sentence_offsets = np.searchsorted(sentence_starts, offsets)
        sentence_starts -= np.repeat(offsets[:-1], np.diff(doc_sentence_offsets))
        terminated_ids = np.insert(token_ids.astype(token_dtype), offsets[1:], end_id)
        yield pa.record_batch(
            {
                "shard": batch["shard"],
                "doc_id": batch["doc_id"],
                "earlier_copies": batch["earlier_copies"],
                "id_bytes": np.full(len(batch), token_dtype.itemsize, np.int32),
                "ids": split_bytes(terminated_ids, offsets + np.arange(len(offsets))),
                "sentences": split_bytes(
                    sentence_starts.astype(np.uint32), doc_sentence_offsets
                ),
            }
        )


def _pack_shard(shard: pa.Table, settings: PackingConfig) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    group_offsets = run_offsets(shard["doc_id"].to_numpy())
    local_copy_numbers = np.arange(len(shard)) - np.repeat(
        group_offsets[:-1], np.diff(group_offsets)
    )
    docs = (
        shard.append_column("copy_no", [local_copy_numbers])
        .sort_by("copy_no")
        .combine_chunks()
    )
    encoded_docs = docs["ids"].chunk(0)
    sentences = docs["sentences"].chunk(0)

    id_bytes = docs["id_bytes"][0].as_py()
    token_ids = concat_bytes(encoded_docs).view(f"u{id_bytes}").astype("<u4")
    doc_offsets = sizes_to_offsets(byte_lengths(encoded_docs) // id_bytes)
    sentence_base_offsets = np.repeat(doc_offsets[:-1], byte_lengths(sentences) // 4)
    sentence_starts = sentence_base_offsets + concat_bytes(sentences).view(np.uint32)
    positions, penalties = _candidate_cuts(doc_offsets, sentence_starts, settings)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), settings.length)
    )

    copy_numbers = docs["earlier_copies"].to_numpy() + docs["copy_no"].to_numpy()
    piece_offsets = np.union1d(doc_offsets, cuts)
    doc_indices = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1
    sequence_indices = np.searchsorted(cuts, piece_offsets[:-1], "right") - 1
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "copy_no": copy_numbers[doc_indices],
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": (docs["shard"][0].as_py() << SEQUENCE_BITS)
            + sequence_indices,
            "offset": piece_offsets[:-1] - cuts[sequence_indices],
            "ids": split_bytes(token_ids, piece_offsets),
        }
    )


def _candidate_cuts(
    doc_offsets: np.ndarray, sentence_starts: np.ndarray, settings: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return cut positions and penalties: document ends, sentence ends and mid-sentence cuts."""
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_starts]))
    step = min(settings.forced_step, settings.length)
    forced_cut_counts = (np.diff(boundaries) - 1) // step
    step_numbers = (
        np.arange(forced_cut_counts.sum())
        - np.repeat(sizes_to_offsets(forced_cut_counts)[:-1], forced_cut_counts)
        + 1
    )
    cuts_by_type = [
        doc_offsets,
        sentence_starts,
        np.repeat(boundaries[:-1], forced_cut_counts) + step_numbers * step,
    ]
    penalties = [0, settings.sentence_penalty, settings.forced_penalty]
    positions = np.concatenate(cuts_by_type)
    sort_indices = np.argsort(positions, kind="stable")
    return (
        positions[sort_indices],
        np.repeat(penalties, [len(cuts) for cuts in cuts_by_type])[sort_indices],
    )
