"""Aggregates that return 0 instead of null for empty or all-null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"


def coalesce_zero(value: Column | str, data_type: str = "bigint") -> Column:
    return F.coalesce(value, F.lit(0)).cast(data_type)


def total(value: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Return the exact sum, ignoring nulls."""
    return coalesce_zero(F.sum(value), data_type)
