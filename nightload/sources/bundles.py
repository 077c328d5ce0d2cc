"""Bundles store the batches of many runs, landed together, in a shared set of files.

One directory per run causes a small-files problem for fleet-wide deliveries. Bundles are immutable.
A log records the runs in each delivery, and the latest entry for a run takes precedence.
"""

from time import time_ns

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.operators.merges import max_row_per_key
from nightload.sources.definitions import METADATA_DIR
from nightload.sources.locations import Location


class Bundles:
    """The bundles of one landed table, each identified by its delivery timestamp."""

    def __init__(self, table: Location):
        self.spark = table.spark
        self._rows = table / METADATA_DIR / "bundles"
        self._log = table / METADATA_DIR / "deliveries"

    def exist(self) -> bool:
        return self._log.exists()

    def location(self, bundle_id: int) -> Location:
        return self._rows / str(bundle_id)

    def add(self, rows: DataFrame, empty_runs: DataFrame) -> None:
        """Write a bundle. The log is updated last, so a partial write is never read."""
        bundle_id = time_ns()
        rows.write.parquet(self.location(bundle_id).path)
        written = self.spark.read.schema(rows.schema).parquet(
            self.location(bundle_id).path
        )
        self._record(
            bundle_id,
            written.select("sync_id").union(empty_runs.select("sync_id")),
            True,
        )

    def supersede(self, runs: DataFrame) -> None:
        """Record that per-run directories supersede any bundled batches of these runs."""
        if self.exist():
            self._record(time_ns(), runs, False)

    def entries(self) -> DataFrame:
        """Return every ``sync_id`` and ``bundle`` pair, including superseded batches."""
        return self._read_log().filter("bundled").drop("bundled")

    def current(self) -> DataFrame:
        """Return the ``sync_id`` and ``bundle`` of each run whose latest batch is in a bundle."""
        latest_entries = max_row_per_key(self._read_log(), ["sync_id"], ["bundle"])
        return latest_entries.filter("bundled").drop("bundled")

    def numbers(self, entries: DataFrame) -> list[int]:
        """Return the sorted ids of the bundles in ``entries`` that still exist."""
        bundle_ids = (
            row.bundle for row in entries.select("bundle").distinct().collect()
        )
        return sorted(
            bundle_id for bundle_id in bundle_ids if self.location(bundle_id).exists()
        )

    def _record(self, bundle_id: int, runs: DataFrame, is_bundled: bool) -> None:
        sync_ids = runs.select(F.col("sync_id").cast("bigint")).dropna().distinct()
        entries = sync_ids.withColumn("bundled", F.lit(is_bundled))
        entries.write.parquet((self._log / f"bundle={bundle_id}").path)

    def _read_log(self) -> DataFrame:
        reader = self.spark.read.schema(
            "sync_id BIGINT, bundled BOOLEAN, bundle BIGINT"
        )
        return reader.parquet(self._log.path)
