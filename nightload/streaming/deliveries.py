"""Streaming file sources for data delivered to an inbox directory."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightload.schemas import SCHEMAS
from nightload.sources.locations import Location

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# A foreachBatch callback that receives a micro-batch and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Inbox:
    """An input directory with one subdirectory of Parquet files per table."""

    spark: SparkSession
    folder: str

    def stream(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table as a stream. ``schema`` is optional for the standard tables."""
        location = Location(self.spark, self.folder) / table
        location.make_folder()
        return self.spark.readStream.schema(schema or SCHEMAS[table]).parquet(
            location.path
        )

    def deliver(self, table: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.folder}/{table}", mode="append")

    def replay(
        self,
        batches: Iterable[Mapping[str, DataFrame]],
        start_query: Callable[[], StreamingQuery],
    ) -> None:
        """Replay historical batches, running the query to completion after each one."""
        for batch in batches:
            for table, rows in batch.items():
                self.deliver(table, rows)
            start_query().awaitTermination()


def split_in_two(rows: DataFrame, condition: Column | None = None) -> list[DataFrame]:
    """Split all rows into two DataFrames by a condition, defaulting to a deterministic hash."""
    condition = (
        F.xxhash64(*rows.columns) < 0
        if condition is None
        else condition.eqNullSafe(True)
    )
    return [rows.filter(condition), rows.filter(~condition)]


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger for a streaming job.

    If ``every`` is set, e.g. to ``"5 minutes"``, the job keeps running. Otherwise it processes the
    available data and stops. Keep the checkpoint together with the job's output tables: it assigns
    the batch IDs that those tables use to detect a micro-batch replayed after a failure.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self, rows: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode(output_mode)
            .foreachBatch(handler)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)

    def start_aggregate(
        self, aggregated_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a streaming aggregation, passing each micro-batch's updated groups to ``handler``.

        Every micro-batch commits every state partition, and the partition count is fixed at the
        first start. Unless configured by the user, it is one per core rather than Spark's 200.
        """
        spark = aggregated_df.sparkSession
        if spark.conf.get(SHUFFLE_PARTITIONS, None):
            return self.start(aggregated_df, handler, "update")
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
        try:
            return self.start(aggregated_df, handler, "update")
        finally:
            spark.conf.unset(SHUFFLE_PARTITIONS)
