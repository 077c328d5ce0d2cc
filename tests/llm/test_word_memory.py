"""Tests for the encoder's word cache. Each test word's bytes serve as its token IDs."""

import numpy as np
import pyarrow as pa

from nightload.llm.tokens import CachedWordEncoder


def encode_and_get_cache_misses(
    encoder: CachedWordEncoder, words: list[bytes]
) -> list[bytes]:
    """Encode each word as a separate text, verify its token IDs, and return the cache misses."""
    cache_misses, joined = [], b"".join(words)

    def encode_words(uncached_words: pa.Array) -> pa.Array:
        cache_misses.extend(uncached_words.to_pylist())
        return uncached_words

    texts = pa.array(words, pa.binary())
    ids, offsets = encoder.encode(texts, np.zeros(len(joined) + 1, bool), encode_words)
    assert ids.tobytes() == joined
    assert (4 * np.diff(offsets)).tolist() == list(map(len, words))
    return cache_misses


def test_encodes_only_uncached_words():
    encoder = CachedWordEncoder()
    assert encode_and_get_cache_misses(encoder, []) == []
    assert encode_and_get_cache_misses(encoder, [b"rain", b"sunshine", b"rain"]) == [
        b"rain",
        b"sunshine",
    ]
    assert encode_and_get_cache_misses(
        encoder, [b"sunshine", b"snow", b"rain", b"snow"]
    ) == [b"snow"]


def test_cache_bounds_memory_and_retains_earliest_and_latest_words():
    def make_long_words(batch: int) -> list[bytes]:
        return [b"%04d%04d" % (batch, index) * 1000 for index in range(50)]

    encoder = CachedWordEncoder()
    baseline_bytes = pa.total_allocated_bytes()
    for batch in range(120):
        encode_and_get_cache_misses(encoder, make_long_words(batch))
        assert pa.total_allocated_bytes() - baseline_bytes < 32 << 20
    repeated_words = make_long_words(119) + make_long_words(60) + make_long_words(0)
    assert encode_and_get_cache_misses(encoder, repeated_words) == make_long_words(60)
