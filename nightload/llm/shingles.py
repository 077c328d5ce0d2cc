"""Compute word shingle sets and circulant MinHash signatures for a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from nightload.llm.arrays import (
    Words,
    combine_hashes,
    hash_values,
    run_offsets,
    window_hashes,
)

SLOT_BITS = 20
SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters for near-duplicate detection.

    A pair with similarity s is missed with probability (1 - s ** rows) ** bands. With the defaults,
    that is 2 in a million at the threshold and 5 in a billion at 0.8.

    Attributes:
        words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two sets to be near duplicates.
        bands: Number of LSH bands. A match in any band makes a candidate pair.
        rows: Number of signature values per band, all of which must match.
        seed: Random seed for the two permutations.
    """

    words: int = 5
    threshold: float = 0.75
    bands: int = 48
    rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if min(self.words, self.bands, self.rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"impossible settings: {self}")


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``length`` words is treated as a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = hash_values(words.values)
    shingles = window_hashes(hashes, length)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < length:
            yield window_hashes(hashes[start:end], end - start)
        else:
            sorted_shingles = np.sort(shingles[start : end - length + 1])
            yield sorted_shingles[run_offsets(sorted_shingles)[:-1]]


class CirculantMinHasher:
    """C-MinHash (Li and Li, 2021), which uses two permutations instead of one per signature value.

    The first permutes a set's slots. Signature value k is the minimum over those slots of the
    second permutation, circularly shifted by k. A slot's values for all shifts are thus contiguous.
    """

    def __init__(self, settings: MinHashConfig):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        self.scatter, permutation = (
            rng.permutation(1 << SLOT_BITS).astype(np.int32) for _ in range(2)
        )
        size = settings.bands * settings.rows
        self.shifted = sliding_window_view(
            np.concatenate([permutation, permutation[: size - 1]]), size
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        slots = self.scatter[shingles >> np.uint64(64 - SLOT_BITS)]
        min_hashes = np.full(self.shifted.shape[1], 1 << SLOT_BITS, np.int32)
        for start in range(0, len(slots), SHINGLE_BATCH_SIZE):
            values = self.shifted[slots[start : start + SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket for each set and band: a hash of the band's number and values."""
        bands = self.settings.bands
        rows = self.settings.rows
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        hashes = np.arange(1, bands + 1, dtype=np.uint64)
        for row_values in signatures.reshape(len(sets), rows, bands).swapaxes(0, 1):
            hashes = combine_hashes(hashes, row_values)
        return hashes.view(np.int64)
