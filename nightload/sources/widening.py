"""Lossless type widening for schema evolution.

Spark's Parquet reader promotes narrower integers and decimals on read, so widening only updates
the table definition and does not rewrite existing files.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]
MAX_DECIMAL_PRECISION = 38


class SchemaConflictError(ValueError):
    """Raised when incoming columns are incompatible with a table's schema."""


def find_common_type(stored_type: DataType, incoming_type: DataType) -> DataType | None:
    """Return the narrowest type of the same family that holds both losslessly, or ``None``."""
    types = stored_type, incoming_type
    if stored_type.simpleString() == incoming_type.simpleString():
        return stored_type
    if all(dtype in INTEGER_TYPES for dtype in types):
        return max(types, key=INTEGER_TYPES.index)
    if all(isinstance(dtype, DecimalType) for dtype in types):
        scale = max(dtype.scale for dtype in types)
        precision = scale + max(dtype.precision - dtype.scale for dtype in types)
        return (
            DecimalType(precision, scale)
            if precision <= MAX_DECIMAL_PRECISION
            else None
        )
    return None


def widen(
    table_name: str,
    stored_schema: StructType,
    incoming_schema: StructType,
    fixed: Collection[str] = (),
) -> StructType:
    """Merge two schemas, widening stored types to fit incoming ones and appending new columns.

    Columns in ``fixed`` accept narrower types but cannot be widened.
    """
    fields = {field.name.lower(): field for field in stored_schema}
    for new_field in incoming_schema:
        old_field = fields.setdefault(new_field.name.lower(), new_field)
        common_type = find_common_type(old_field.dataType, new_field.dataType)
        if common_type is None or (
            common_type != old_field.dataType and old_field.name in fixed
        ):
            stored_type = old_field.dataType.simpleString()
            incoming_type = new_field.dataType.simpleString()
            raise SchemaConflictError(
                f"{table_name}.{new_field.name} is stored as {stored_type} but arrives as {incoming_type}"
            )
        fields[new_field.name.lower()] = StructField(
            old_field.name, common_type, metadata=old_field.metadata
        )
    return StructType(list(fields.values()))


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in ``schema``, which must already be widened to fit them."""
    target_types = {field.name.lower(): field.dataType for field in schema}
    columns_to_cast = (
        name
        for name, dtype in rows.dtypes
        if dtype != target_types[name.lower()].simpleString()
    )
    return rows.withColumns(
        {name: rows[name].cast(target_types[name.lower()]) for name in columns_to_cast}
    )
