"""File listing and lossless CSV reads and writes for a landing area."""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.functions.checksums import checksum, row_hash
from nightload.functions.dates import to_utc_timestamp_ntz
from nightload.sources.local_files import read_lines, write_lines
from nightload.sources.locations import Location

# UTF-8 with a header and doubled quotes. Null is written as an empty field, an empty string as "".
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files can't be split across tasks, so keep them small.
MAX_ROWS_PER_CSV = 1_000_000
LISTING_TASKS_PER_CORE = 2


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List data files recursively with ``file_name``, UTC ``modified_at`` and ``size_bytes``.

    ``path`` and ``modified_micros`` give the same name and time in the form Spark's readers accept.
    File contents are not read. Marker and checksum files (prefixed with ``_`` or ``.``) are skipped.
    """
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    metadata_df = files_df.select(
        F.expr("_metadata.file_path AS file_name"),
        to_utc_timestamp_ntz("modificationTime").alias("modified_at"),
        F.expr("length AS size_bytes"),
        F.expr("unix_micros(modificationTime) AS modified_micros"),
        "path",
    )
    # Coalesce because Spark plans a task for every few files, even when only metadata is read.
    return metadata_df.coalesce(
        LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def write_csv(rows: DataFrame, folder: str, split_by: Sequence[str] = ()) -> None:
    """Append rows to a landing directory as new CSV files, partitioned by ``split_by``."""
    target = Location(rows.sparkSession, folder)
    if split_by and (local_path := target.local_path()):
        data_columns = rows.drop(*split_by).columns
        header = F.to_csv(F.struct(*map(F.lit, data_columns)), CSV_DIALECT)
        line = F.to_csv(F.struct(*(f"`{name}`" for name in data_columns)), CSV_DIALECT)
        lines_df = rows.select(*(F.col(name).cast("string") for name in split_by), line)
        (header_line,) = rows.sparkSession.range(1).select(header).first()
        write_lines(lines_df, local_path, split_by, header_line, MAX_ROWS_PER_CSV)
        return
    writer = rows.write.options(
        **CSV_DIALECT, lineSep="\n", maxRecordsPerFile=MAX_ROWS_PER_CSV
    )
    writer.partitionBy(*split_by).csv(folder, mode="append")


def check_headers(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``line_end`` and whether the header matches (``fits``) per non-empty ``file_name``."""
    lines_df = spark.read.text(_escape_glob_paths(paths), lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    normalized_header = F.lower(F.translate("header", '\ufeff"\r', ""))
    return (
        lines_df.select(
            "_metadata.file_path", "value", F.monotonically_increasing_id().alias("no")
        )
        .groupBy(F.col("file_path").alias("file_name"))
        .agg(F.expr("min_by(value, no) AS header"))
        .select(
            "file_name",
            F.when(F.col("header").endswith("\r"), "\r\n")
            .otherwise("\n")
            .alias("line_end"),
            (normalized_header == ",".join(columns).lower()).alias("fits"),
        )
    )


def measure_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``lines`` count and ``checksum`` per non-empty ``file_name``, excluding headers.

    Lines are not parsed, so large files can be split across tasks and corrupt files still measured.
    """
    text_df = spark.read.text(_escape_glob_paths(paths), lineSep="\n")
    in_first_block = F.expr("_metadata.file_block_start = 0")
    hashed_df = text_df.select(
        F.expr("_metadata.file_path AS file_name"),
        F.when(in_first_block, F.monotonically_increasing_id()).alias("no"),
        row_hash(text_df.schema).alias("hash"),
    )
    return hashed_df.groupBy("file_name").agg(
        F.expr("count(*) - 1 AS lines"),
        F.expr("sum(hash) - min_by(hash, no) AS checksum"),
    )


def measure_small_files(files: DataFrame) -> DataFrame:
    """Like ``measure_lines``, but per ``path`` for non-empty, uncompressed, mounted files."""
    lines_df = read_lines(files).selectExpr("path", "posexplode(lines) AS (no, line)")
    text_df = lines_df.selectExpr("path", "no", "string(line) AS value")
    schema = text_df.select("value").schema
    header_hash = F.sum(F.when(F.col("no") == 0, row_hash(schema)))
    return text_df.groupBy("path").agg(
        F.expr("count(*) - 1 AS lines"),
        (checksum(schema) - header_hash).alias("checksum"),
    )


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    line_end: str = "\n",
) -> DataFrame:
    """Read the declared columns as strings and add ``file_name``.

    Rows with too few or too many fields also have their raw text in ``malformed_row``. A header
    that doesn't match ``columns`` fails the read, since values would map to the wrong columns.
    """
    schema = ", ".join(f"`{column}` STRING" for column in [*columns, "malformed_row"])
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT,
        lineSep=line_end,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord="malformed_row",
        # By default "" is also read as null. A unique sentinel keeps the two distinct.
        nullValue=uuid4().hex,
    )
    return reader.csv(_escape_glob_paths(paths)).withColumn(
        "file_name", F.expr("_metadata.file_path")
    )


def _escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters, since Spark treats every path as a glob pattern."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
