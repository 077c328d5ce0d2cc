"""Vectorised NumPy and Arrow helpers for processing a batch of texts within a task."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Processing a batch needs about 20 times as much memory as its text.
BATCH_BYTES = 4 << 20
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of ``column``. Values are never split."""
    for batch in batches:
        sizes = byte_lengths(batch[column])
        slice_ids = (np.cumsum(sizes) - sizes) // limit
        for start, end in pairwise(run_offsets(slice_ids)):
            yield batch.slice(start, end - start)
            # Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a null-free string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def split_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into one binary value per segment."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def compress(values: np.ndarray) -> bytes:
    """Compress unsigned integers with zstd, one byte plane at a time."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    compressed = [
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
    ]
    return np.array(planes.shape, np.int64).tobytes() + b"".join(compressed)


def decompress(compressed: bytes) -> np.ndarray:
    """Restore the integers encoded by ``compress``."""
    shape = np.frombuffer(compressed, np.int64, 2)
    data = pa.decompress(compressed[shape.nbytes :], int(shape.prod()), "zstd")
    planes = np.frombuffer(data, np.uint8).reshape(shape)
    return sum(
        plane.astype(np.int64) << 8 * byte_index
        for byte_index, plane in enumerate(planes)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer array. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise. The result is order-sensitive."""
    mixed = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) + right


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value, hashing each distinct value only once."""
    encoded = values.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the combined hash of each sliding window of ``length`` hashes."""
    window_count = max(len(hashes) - length + 1, 0)
    windows = hashes[:window_count]
    for offset in range(1, length):
        windows = combine_hashes(windows, hashes[offset : offset + window_count])
    return windows


def without_words(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """Remove spans of words from the text, including each word's trailing whitespace.

    Spans are end-exclusive, must be sorted by start, and may overlap.
    """
    if not spans:
        return text
    is_space = IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    parts, cursor = [], 0
    for start, end in spans:
        parts.append(text[cursor : word_starts[start]])
        cursor = max(cursor, word_starts[end])
    return b"".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class Words:
    """Flattened words of several texts, with the word count of each text."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(word_lists.flatten(), list_lengths(word_lists))

    @property
    def offsets(self) -> np.ndarray:
        return sizes_to_offsets(self.counts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
