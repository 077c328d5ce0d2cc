"""Count word n-grams across a corpus and attach the relevant counts to each block of texts.

The full count table does not fit on one executor. Instead, each block hash-partitions its distinct
n-grams and their local training counts into buckets, and receives the global totals in response.
Even the most frequent n-gram is sent to its bucket only once per block.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.llm.arrays import (
    Words,
    split_batches_by_size,
    combine_hashes,
    compress,
    decompress,
    hash_values,
    run_offsets,
)
from nightload.llm.parcels import ShuffleRouter, deserialize_records
from nightload.llm.steps import CheckpointManager
from nightload.operators.ordered import ROW_OFFSET_BITS

# Boundary tokens added around every text. Their strings cannot collide with a real word.
START, END = 0, 1
BOUNDARY_TOKENS = [" start", " end"]

BLOCK_SCHEMA = (
    "doc_ids ARRAY<BIGINT>, trains ARRAY<BOOLEAN>, tokens BINARY, vocabulary BINARY"
)
REQUEST_DTYPES = {"key": np.uint64, "uses": np.uint32, "block": np.uint32}
# ``first`` flags exactly one response for each n-gram that occurs in the training set.
RESPONSE_DTYPES = {"total": np.uint64, "first": np.bool_, "source": np.uint32}


@dataclass(frozen=True)
class NGrams:
    """A block's distinct n-grams of one length, sorted by their history and last ``token``.

    Attributes:
        at: Index of the n-gram ending at each token position in the block.
        history: Index of the (n-1)-gram obtained by dropping each n-gram's last token.
        suffix: Index of the (n-1)-gram obtained by dropping each n-gram's first token.
        keys: 64-bit hash of each n-gram, consistent across blocks.
    """

    at: np.ndarray
    history: np.ndarray
    token: np.ndarray
    suffix: np.ndarray
    keys: np.ndarray


class Block:
    """A few megabytes of texts encoded as token ids, each delimited by ``START`` and ``END``."""

    def __init__(self, row: dict):
        self.row = row
        self.tokens = decompress(row["tokens"])
        self.origins = np.flatnonzero(self.tokens == START)
        self.sizes = np.diff(self.origins, append=len(self.tokens))

    @classmethod
    def each(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Block"]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield cls(*batch.slice(row_index, 1).to_pylist())

    def grams(self, order: int) -> list[NGrams]:
        """Return the n-grams of each length up to ``order``, left-padding texts with ``START``."""
        word_hashes = np.frombuffer(self.row["vocabulary"], np.uint64)
        zeros = np.zeros(len(word_hashes), np.int64)
        levels = [
            NGrams(self.tokens, zeros, np.arange(len(word_hashes)), zeros, word_hashes)
        ]
        prev_positions = np.arange(len(self.tokens)) - (self.tokens != START)
        while len(levels) < order:
            lower_order = levels[-1]
            pairs, ngram_indices = np.unique(
                lower_order.at[prev_positions] << 32 | self.tokens, return_inverse=True
            )
            history = pairs >> 32
            token = pairs & 0xFFFFFFFF
            suffix = np.empty_like(pairs)
            suffix[ngram_indices] = lower_order.at
            keys = combine_hashes(lower_order.keys[history], word_hashes[token])
            levels.append(NGrams(ngram_indices, history, token, suffix, keys))
        return levels

    def uses(self, ngrams: NGrams) -> np.ndarray:
        """Count the occurrences of each n-gram in this block's training texts."""
        training_mask = np.repeat(self.row["trains"], self.sizes)
        return np.bincount(ngrams.at[training_mask], minlength=len(ngrams.keys))

    def counted_grams(self) -> tuple[list[NGrams], list[np.ndarray]]:
        """Return the n-grams and global training counts of a block from ``count_ngrams``."""
        levels = self.grams(len(self.row["totals"]))
        totals = []
        for ngrams, compressed_counts in zip(levels, self.row["totals"]):
            bucket_ids = ShuffleRouter(REQUEST_DTYPES, self.row["buckets"]).bucket_of(
                ngrams.keys
            )
            totals.append(np.empty(len(ngrams.keys), np.int64))
            totals[-1][np.argsort(bucket_ids, kind="stable")] = decompress(
                compressed_counts
            )
        return levels, totals


@dataclass(frozen=True)
class CountedCorpus:
    """Counted blocks with total and distinct training token counts, including end tokens."""

    blocks: DataFrame
    tokens: int
    distinct_tokens: int


def count_ngrams(
    texts: DataFrame, order: int, checkpoints: CheckpointManager
) -> CountedCorpus:
    """Count n-grams up to length ``order`` in the ``text`` of rows where ``trains`` is true."""
    blocks = texts.mapInArrow(_encode_blocks, f"{BLOCK_SCHEMA}, n_tokens BIGINT")
    blocks = checkpoints.save(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )
    partition_id = f"shiftright(block, {ROW_OFFSET_BITS})"
    row_offset = f"(block & {2**ROW_OFFSET_BITS - 1})"
    stats = blocks.selectExpr(
        "count(*)",
        f"max({partition_id}) + 1",
        f"max({row_offset}) + 1",
        "sum(n_tokens)",
    )
    n_blocks, n_partitions, max_partition_rows, n_tokens = (
        stat or 0 for stat in stats.first()
    )
    blocks = blocks.withColumn(
        "block", F.expr(f"{partition_id} * {max_partition_rows} + {row_offset}")
    )

    n_buckets = max(
        n_blocks, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    request_router = ShuffleRouter(REQUEST_DTYPES, n_buckets)
    response_router = ShuffleRouter(
        RESPONSE_DTYPES, max(n_partitions * max_partition_rows, 1)
    )
    totals_by_length = {}
    # Process the longest n-grams first: they need the most disk space, and no other counts use any yet.
    for length in range(order, 0, -1):
        requests = request_router.deliver(
            blocks.mapInArrow(
                partial(_ask, length=length, route=request_router),
                request_router.schema,
            )
        )
        by_key = requests.groupBy("bucket")
        responses = by_key.applyInArrow(
            lambda bucket: _aggregate_counts(bucket, response_router),
            response_router.schema,
        )
        by_block = response_router.deliver(responses).groupBy("bucket")
        block_counts = by_block.applyInArrow(
            _gather_block_counts, "block BIGINT, totals BINARY, firsts BIGINT"
        )
        totals_by_length[length] = checkpoints.save(block_counts)

    counted_blocks = blocks.withColumn("buckets", F.lit(n_buckets))
    for length, totals_df in totals_by_length.items():
        totals_df = totals_df.selectExpr("block", f"totals AS totals_{length}")
        counted_blocks = counted_blocks.join(totals_df.hint("merge"), "block")
    total_columns = [f"totals_{length}" for length in sorted(totals_by_length)]
    vocab_size_with_start = totals_by_length[1].select(F.sum("firsts")).first()[0] or 0
    counted_blocks = counted_blocks.withColumn("totals", F.array(*total_columns)).drop(
        *total_columns
    )
    return CountedCorpus(counted_blocks, n_tokens, max(vocab_size_with_start - 1, 0))


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        words = Words.of(pc.ascii_lower(batch["text"]))
        encoded = words.values.dictionary_encode()
        training_mask = batch["trains"].to_numpy(False)
        tokens = np.full(len(encoded) + 2 * len(batch), END)
        tokens[words.offsets[:-1] + 2 * np.arange(len(batch))] = START
        word_positions = np.arange(len(encoded)) + 2 * words.owners + 1
        tokens[word_positions] = encoded.indices.to_numpy() + len(BOUNDARY_TOKENS)
        vocabulary = pa.concat_arrays(
            [pa.array(BOUNDARY_TOKENS, encoded.dictionary.type), encoded.dictionary]
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "trains": pa.ListArray.from_arrays([0, len(batch)], batch["trains"]),
                "tokens": [compress(tokens)],
                "vocabulary": [hash_values(vocabulary).tobytes()],
                "n_tokens": [(words.counts[training_mask] + 1).sum()],
            }
        )


def _ask(
    batches: Iterable[pa.RecordBatch], length: int, route: ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    for block in Block.each(batches):
        ngrams = block.grams(length)[-1]
        block_ids = np.full(len(ngrams.keys), block.row["block"], np.uint32)
        requests = {
            "key": ngrams.keys,
            "uses": block.uses(ngrams).astype(np.uint32),
            "block": block_ids,
        }
        yield route.wrap(requests, ngrams.keys)


def _aggregate_counts(bucket: pa.Table, response_router: ShuffleRouter) -> pa.Table:
    """Sum counts by key and respond in request order, so keys need not be shuffled back."""
    requests = deserialize_records(bucket, REQUEST_DTYPES)
    sort_indices = np.argsort(requests["key"])
    offsets = run_offsets(requests["key"][sort_indices])
    totals = np.add.reduceat(
        requests["uses"][sort_indices], offsets[:-1], dtype=np.uint64
    )
    responses = {
        name: np.zeros(len(sort_indices), dtype)
        for name, dtype in RESPONSE_DTYPES.items()
    }
    responses["total"][sort_indices] = np.repeat(totals, np.diff(offsets))
    responses["first"][sort_indices[offsets[:-1]]] = totals > 0
    responses["source"][:] = bucket["bucket"][0].as_py()
    return pa.table(response_router.wrap(responses, requests["block"]))


def _gather_block_counts(block: pa.Table) -> pa.Table:
    responses = deserialize_records(block, RESPONSE_DTYPES)
    totals = compress(
        responses["total"][np.argsort(responses["source"], kind="stable")]
    )
    n_first_responses = np.count_nonzero(responses["first"])
    return pa.table(
        {
            "block": block["bucket"][:1],
            "totals": [totals],
            "firsts": [n_first_responses],
        }
    )
