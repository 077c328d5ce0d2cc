"""Direct I/O for large numbers of small text files on a file system mounted on every executor.

Without its native library, Hadoop spawns a process for each local file and directory it creates,
which takes far longer than writing a shop's rows. Spark's readers collect all paths on the driver.
"""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice
from uuid import uuid4
from zlib import crc32

from pyspark.sql import DataFrame, Row, SparkSession

from nightload.sources.layouts import NULL_PARTITION
from nightload.sources.scratch import Scratch

# Characters that Spark escapes in partition directory names.
ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
# File names that Spark's readers ignore.
HIDDEN_FILE_PATTERN = r"(?s)\..*|_[^=]*|.*\._COPYING_"


def write_lines(
    lines_df: DataFrame,
    output_dir: str,
    split_by: Sequence[str],
    header: str,
    lines_per_file: int,
) -> None:
    """Append CSV files using the same directory structure as ``partitionBy``.

    ``lines_df`` has the ``split_by`` columns as strings, followed by the CSV line. Files stay hidden
    until all are written, so failed writes and task retries leave no partial or duplicate data to load.
    """

    def format_partition_dir(column: str, value: str | None) -> str:
        escaped = re.sub(
            ESCAPED_CHARS_PATTERN,
            lambda match: f"%{ord(match[0]):02X}",
            value or NULL_PARTITION,
        )
        return f"{column}={escaped}"

    def stage_files(rows: Iterator[Row]) -> Iterator[tuple[str, str]]:
        for partition_values, group in groupby(rows, lambda row: row[:-1]):
            partition_dir = os.path.join(
                output_dir, *map(format_partition_dir, split_by, partition_values)
            )
            os.makedirs(partition_dir, exist_ok=True)
            lines = (f"{line}\n" for *_, line in group)
            for first_line in lines:
                file_name = f"part-{uuid4()}.csv"
                with open(
                    f"{partition_dir}/.{file_name}", "x", encoding="utf-8", newline=""
                ) as file:
                    file.writelines(
                        chain(
                            [header, "\n", first_line],
                            islice(lines, lines_per_file - 1),
                        )
                    )
                yield partition_dir, file_name

    def commit_file(file: Row) -> None:
        if not os.path.exists(f"{file.folder}/{file.name}"):
            os.rename(f"{file.folder}/.{file.name}", f"{file.folder}/{file.name}")

    os.makedirs(output_dir, exist_ok=True)
    staged_rdd = lines_df.sortWithinPartitions(*split_by).rdd.mapPartitions(stage_files)
    with Scratch(lines_df.sparkSession) as scratch:
        staged_df = lines_df.sparkSession.createDataFrame(
            staged_rdd, "folder STRING, name STRING"
        )
        scratch.save(staged_df).foreach(commit_file)


def find_files(spark: SparkSession, root_dir: str, num_tasks: int) -> DataFrame:
    """Recursively list ``path`` and ``size_bytes`` of data files in subdirectories of ``root_dir``.

    Each subdirectory's entries are distributed across tasks by a hash of their name.
    """

    def list_visible(path: str) -> Iterator[os.DirEntry]:
        with os.scandir(path) as entries:
            yield from (
                entry
                for entry in entries
                if not re.fullmatch(HIDDEN_FILE_PATTERN, entry.name)
            )

    def walk_files(entry: os.DirEntry) -> Iterator[tuple[str, int]]:
        if entry.is_dir():
            yield from chain.from_iterable(map(walk_files, list_visible(entry.path)))
        elif entry.is_file():
            yield f"file:{entry.path}", entry.stat().st_size

    def list_task_files(task_index: int) -> Iterator[tuple[str, int]]:
        for subdir in (entry for entry in list_visible(root_dir) if entry.is_dir()):
            for entry in list_visible(subdir.path):
                if crc32(os.fsencode(entry.name)) % num_tasks == task_index:
                    yield from walk_files(entry)

    files_rdd = spark.sparkContext.parallelize(range(num_tasks), num_tasks).flatMap(
        list_task_files
    )
    return spark.createDataFrame(files_rdd, "path STRING, size_bytes BIGINT")


def read_lines(files_df: DataFrame) -> DataFrame:
    """Read small files listed by ``find_files``, returning each ``path`` and its binary ``lines``."""

    def read_file(file: Row) -> tuple[str, list[bytes]]:
        with open(file.path.removeprefix("file:"), "rb") as stream:
            return file.path, [line.removesuffix(b"\n") for line in stream]

    contents_rdd = files_df.select("path").rdd.map(read_file)
    schema = "path STRING, lines ARRAY<BINARY>"
    return files_df.sparkSession.createDataFrame(
        contents_rdd, schema, verifySchema=False
    )
