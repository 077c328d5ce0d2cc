"""Checkpointing for jobs that shuffle a whole corpus several times."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from nightload.session import configure
from nightload.sources.scratch import Scratch

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CheckpointManager(Scratch):
    """Saves intermediate results to scratch space and cleans up their shuffle files.

    Spark otherwise keeps shuffle files until they are garbage collected, so a multi-step job would
    need enough disk space for all of its steps at once.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(configure(spark))

    def save(
        self, rows: DataFrame, settings: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Checkpoint ``rows``, applying the Spark ``settings`` only while they are computed."""
        settings = {SHUFFLE_CLEANUP_KEY: "true", **(settings or {})}
        original_settings = {key: self.spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                self.spark.conf.set(key, value)
            return super().save(rows)
        finally:
            for key, value in original_settings.items():
                self.spark.conf.set(key, value)
