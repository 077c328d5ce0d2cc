"""Pack many small records into a few rows to reduce shuffle overhead.

Each Spark row adds tens of bytes of overhead, which is more than the record for one word window.
A packed row stores all of a batch's records for the same destination in columnar form.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightload.llm.arrays import (
    split_batches_by_size,
    split_bytes,
    concat_bytes,
    run_offsets,
)

Records = dict[str, np.ndarray]

# Maximum number of destinations that one batch is split across.
FAN_OUT = 1024


@dataclass(frozen=True)
class ShuffleRouter:
    """Route records with the given column ``types`` to one of ``buckets`` hash buckets.

    The bucket count grows with the corpus but the batch size does not, so a packed row per bucket
    would eventually hold a single record. Above ``FAN_OUT`` buckets, the shuffle therefore runs in
    stages. Each stage sends records to a range of buckets, where they are merged with records from
    other batches and partitioned again.
    """

    types: Mapping[str, type]
    buckets: int

    @property
    def schema(self) -> str:
        return ", ".join(
            ["bucket BIGINT", *(f"{name} BINARY" for name in ("bound", *self.types))]
        )

    @property
    def spans(self) -> list[int]:
        """The number of buckets per destination range at each shuffle stage."""
        n_stages = next(
            n_stages for n_stages in count(1) if FAN_OUT**n_stages >= self.buckets
        )
        fan_out = next(
            fan_out for fan_out in count(1) if fan_out**n_stages >= self.buckets
        )
        return [
            fan_out**remaining_stages for remaining_stages in reversed(range(n_stages))
        ]

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.buckets)).astype(
            np.min_scalar_type(self.buckets)
        )

    def wrap(self, records: Records, hashes: np.ndarray) -> pa.RecordBatch:
        """Assign records to buckets by hash and pack them for the first shuffle stage."""
        return _serialize_records(records, self.bucket_of(hashes), self.spans[0])

    def deliver(self, packed_df: DataFrame) -> DataFrame:
        """Run the intermediate shuffle stages. The caller finishes by grouping on ``bucket``.

        Records sent from one batch to one bucket stay contiguous and keep their order.
        """
        for span in self.spans[1:]:
            shuffled_df = packed_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            packed_df = shuffled_df.mapInArrow(
                partial(self.forward, span=span), self.schema
            )
        return packed_df

    def forward(
        self, batches: Iterable[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        """Repack the records from one shuffle stage for the next."""
        for batch in split_batches_by_size(batches, "bound"):
            records = deserialize_records(
                pa.table(batch), {"bound": np.uint32, **self.types}
            )
            yield _serialize_records(records, records.pop("bound"), span)


def select(records: Records, indexer: np.ndarray) -> Records:
    return {name: values[indexer] for name, values in records.items()}


def deserialize_records(packed_rows: pa.Table, dtypes: Mapping[str, type]) -> Records:
    """Unpack one bucket's packed rows into a NumPy array per column."""
    return {
        name: np.concatenate(
            [concat_bytes(chunk) for chunk in packed_rows[name].chunks]
        ).view(dtype)
        for name, dtype in dtypes.items()
        if name in packed_rows.column_names
    }


def _serialize_records(
    records: Records, bound: np.ndarray, span: int
) -> pa.RecordBatch:
    """Pack records into one row per range of ``span`` buckets.

    ``bound`` holds each record's destination bucket and is serialized in all but the last stage.
    """
    range_ids = bound // span
    sort_indices = np.argsort(range_ids, kind="stable")
    offsets = run_offsets(range_ids[sort_indices])
    return pa.record_batch(
        {
            "bucket": range_ids[sort_indices[offsets[:-1]]].astype(np.int64),
            "bound": split_bytes(
                bound[sort_indices].astype(np.uint32), offsets * (span > 1)
            ),
            **{
                name: split_bytes(values[sort_indices], offsets)
                for name, values in records.items()
            },
        }
    )
