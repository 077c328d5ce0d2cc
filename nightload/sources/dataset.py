"""A directory containing a fleet's control, replicated and source tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightload.schemas import SCHEMAS
from nightload.session import configure
from nightload.sources.store import TableStore


class Dataset(TableStore):
    """Plain Parquet tables at ``<path>/<name>.parquet``, read with their declared schemas.

    A replicated table contains two kinds of rows: rows already in the warehouse have a null
    ``sync_id``, and rows waiting to be loaded carry their run ID. The directory can therefore
    serve as the landing area for a sync, exposing either all of its tables or only those listed
    in ``offered``.
    """

    def __init__(
        self, spark: SparkSession, path: str, offered: Collection[str] = tuple(SCHEMAS)
    ):
        super().__init__(configure(spark), path)
        self.offered = offered

    def names(self) -> list[str]:
        return [name for name in super().names() if name in self.offered]

    def columns(self, name: str) -> list[str]:
        return StructType.fromDDL(SCHEMAS[name]).names

    def stored(self, name: str) -> DataFrame:
        return self.read(name).filter("sync_id IS NULL")

    def landed(self, name: str) -> DataFrame:
        return self.read(name).filter("sync_id IS NOT NULL")

    def _read_plain(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name).path)
