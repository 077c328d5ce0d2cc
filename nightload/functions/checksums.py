"""Checksums over multisets of rows, independent of row and column order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

CHECKSUM_TYPE = "decimal(38,0)"


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit hash of a row's column names and values, cast so that sums don't overflow.

    Widening a column's type or adding a null column doesn't change the hash.
    """
    fields = sorted(schema, key=lambda field: field.name.lower())
    return F.xxhash64(*(expr for field in fields for expr in _hash_inputs(field))).cast(
        CHECKSUM_TYPE
    )


def checksum(schema: StructType) -> Column:
    """Return the sum of the row hashes. Duplicate rows don't cancel out."""
    return F.coalesce(F.sum(row_hash(schema)), F.lit(0).cast(CHECKSUM_TYPE))


def _hash_inputs(field: StructField) -> list[Column]:
    value = F.col(f"`{field.name}`")
    # xxhash64 skips nulls, so include the column name to identify which column a value came from.
    name = F.when(value.isNotNull(), field.name.lower())
    if isinstance(field.dataType, IntegralType):
        return [name, value.cast("bigint")]
    if isinstance(field.dataType, DecimalType):
        return [
            name,
            F.floor(value).cast("decimal(38,0)"),
            (value % 1).cast("decimal(38,38)"),
        ]
    return [name, value if isinstance(field.dataType, AtomicType) else F.to_json(value)]
