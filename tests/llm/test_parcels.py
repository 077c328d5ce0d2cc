"""Tests that records are routed in large shuffle blocks regardless of the bucket count."""

import numpy as np
import pyarrow as pa
import pytest

from nightload.llm.arrays import BATCH_BYTES, compress, decompress
from nightload.llm.parcels import FAN_OUT, ShuffleRouter, deserialize_records

RECORDS_PER_BATCH = 300_000


@pytest.mark.parametrize("terabytes", [0.001, 0.03, 1, 100])
def test_fan_out_is_bounded_at_every_shuffle_stage(terabytes):
    rng = np.random.default_rng(0)
    router = ShuffleRouter({"n": np.uint64}, int(terabytes * 1e12) // BATCH_BYTES)
    hashes = rng.integers(router.buckets, size=RECORDS_PER_BATCH, dtype=np.uint64)
    assert len(router.wrap({"n": hashes}, hashes)) <= FAN_OUT
    for previous_span, span in zip(router.spans, router.spans[1:]):
        # Simulate a task's input: one bucket range, gathered from many batches.
        hashes = rng.integers(previous_span, size=RECORDS_PER_BATCH, dtype=np.uint64)
        (blocks,) = router.forward([router.wrap({"n": hashes}, hashes)], span)
        assert len(blocks) <= FAN_OUT
        for index in (0, len(blocks) - 1):
            records = deserialize_records(
                pa.table(blocks.slice(index, 1)), router.types
            )["n"]
            expected = hashes[hashes // span == blocks["bucket"][index].as_py()]
            assert records.tolist() == expected.tolist()
    assert router.spans[-1] == 1


@pytest.mark.parametrize("numbers", [[], [0], [255, 0, 7], [256], [1, 2**40, 2**62]])
def test_integer_compression_round_trips(numbers):
    assert decompress(compress(np.array(numbers, np.int64))).tolist() == numbers
