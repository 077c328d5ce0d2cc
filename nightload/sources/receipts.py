"""Receipts: the row counts and checksums that a sender reports for each run and table.

Without a receipt, a missing or truncated batch is indistinguishable from deletes at the source.
"""

from time import time_ns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightload.functions.checksums import CHECKSUM_TYPE, checksum
from nightload.operators.merges import max_row_per_key
from nightload.sources.store import TableStore

RECEIPTS_DIR = "receipts"
BATCH_KEY = ["service_id", "sync_id", "table_name"]
RECEIPT_SCHEMA = f"""service_id STRING, sync_id BIGINT, table_name STRING, column_types STRING,
                      row_count BIGINT, checksum {CHECKSUM_TYPE}"""


def build_receipt_aggregates(schema: StructType) -> list[Column]:
    """Return the row count and checksum aggregates for a batch's receipt."""
    return [F.count(F.lit(1)).alias("row_count"), checksum(schema).alias("checksum")]


def write_receipts(landing: TableStore, receipts_df: DataFrame) -> None:
    """Write receipts to a new partition to avoid conflicts between concurrent senders."""
    schema = StructType.fromDDL(RECEIPT_SCHEMA)
    typed_df = receipts_df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )
    typed_df.write.parquet(
        (landing.root / RECEIPTS_DIR / f"written_ns={time_ns()}").path
    )


def has_receipts(landing: TableStore) -> bool:
    return (landing.root / RECEIPTS_DIR).exists()


def read_receipts(landing: TableStore) -> DataFrame:
    """Return the latest receipt for each batch, since a batch may be landed more than once."""
    reader = landing.spark.read.schema(f"{RECEIPT_SCHEMA}, written_ns BIGINT")
    receipts_df = reader.parquet((landing.root / RECEIPTS_DIR).path)
    return max_row_per_key(receipts_df, BATCH_KEY, ["written_ns"]).drop("written_ns")
