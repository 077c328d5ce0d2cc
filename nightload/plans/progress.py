"""Checkpoint the current job's progress in the warehouse so that another process can resume it."""

import json
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from nightload.operators.merges import union_by_name
from nightload.sources.store import TableStore

STAGED, FINISHED = "staged", "finished"
ROWS_PER_STAGED_FILE = 1_000_000


class JobProgress:
    """Completed steps and staged data of the job in progress, or of the next job if there is none.

    Jobs are numbered from 1. A step is complete when its marker file exists.
    """

    def __init__(self, warehouse: TableStore):
        self._spark = warehouse.spark
        self._jobs = warehouse.root / "_progress"
        self._staging = warehouse.root / "_staging"
        self.job_no = max(map(int, self._jobs.children()), default=1)
        if self.has(FINISHED):
            self.job_no += 1

    def has(self, step: str) -> bool:
        return (self._jobs / f"{self.job_no}/{step}").exists()

    def mark(self, step: str, details: object = None) -> None:
        (self._jobs / f"{self.job_no}/{step}").write_text(json.dumps(details))

    def details(self, step: str):
        return json.loads((self._jobs / f"{self.job_no}/{step}").read_text())

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` under ``name``, overwriting the previous job's data, and read them back."""
        writer = rows.write.option("maxRecordsPerFile", ROWS_PER_STAGED_FILE)
        writer.mode("overwrite").parquet((self._staging / name).path)
        (self._staging / f"{name}.json").write_text(rows.schema.json())
        return self.staged(name)

    def staged(self, name: str) -> DataFrame:
        schema = StructType.fromJson((self._staging / f"{name}.json").read_json())
        return self._spark.read.schema(schema).parquet((self._staging / name).path)

    def staged_in_pieces(self, name: str) -> DataFrame:
        """Read staged rows with about one file per task, so tasks can sort without spilling.

        Spark splits each scan across all cores, so each scan is given one file per core.
        """
        df = self.staged(name)
        directory = self._staging / name
        parallelism = self._spark.sparkContext.defaultParallelism
        paths = [
            (directory / file).path
            for file in directory.children()
            if file.startswith("part-")
        ]
        if len(paths) <= parallelism:
            return df
        reader = self._spark.read.schema(df.schema)
        return union_by_name(
            reader.parquet(*chunk) for chunk in batched(paths, parallelism)
        )


def require_no_unfinished_job(warehouse: TableStore) -> None:
    """Raise if a staged job is pending, as it would publish results based on stale table state."""
    if JobProgress(warehouse).has(STAGED):
        raise RuntimeError(
            "the warehouse has an unfinished job, which would undo the change"
        )
