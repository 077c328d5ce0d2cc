"""Build DataFrames from literal configuration values."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small config DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    rows_json = F.lit(json.dumps(list(rows), default=str))
    parsed = F.from_json(rows_json, f"ARRAY<STRUCT<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
