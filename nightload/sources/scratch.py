"""Temporary directories on the cluster's shared storage."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from nightload.sources.locations import Location
from nightload.sources.store import TableStore


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nightload-"))
    return sc.getCheckpointDir()


class Scratch:
    """A uniquely named temporary directory under the checkpoint directory.

    It is deleted at the end of a ``with`` block. Otherwise it is kept until the application exits,
    so DataFrames that read from it stay valid. The library never deletes anything else.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._own = (
            Location(spark, get_checkpoint_dir(spark)) / f"nightload-{uuid4().hex}"
        )
        self._own.make_folder()
        self._own.file_system.deleteOnExit(self._own.hadoop_path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._own.file_system.cancelDeleteOnExit(self._own.hadoop_path)
        self._own.file_system.delete(self._own.hadoop_path, True)

    def path(self, name: str) -> str:
        return (self._own / name).path

    def new_path(self) -> str:
        return self.path(uuid4().hex)

    def store(self, name: str) -> TableStore:
        return TableStore(self.spark, self._own / name)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame by writing it to Parquet and reading it back.

        This truncates lineage in a way that survives executor loss, and gives the optimizer accurate
        size statistics so that it only broadcasts small data. Materialize an aggregate before joining
        it back to its input; otherwise Spark can't apply skew join optimization to hot keys.
        """
        path = self.new_path()
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
