"""Tests for writing and listing small CSV files on a mounted file system, using synthetic data."""

from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from nightload.sources import landed_files
from nightload.sources.landed_files import CSV_DIALECT, list_files, write_csv
from tests.support import make_df

ROW_SCHEMA = "shop STRING, note STRING, at TIMESTAMP_NTZ, amount DECIMAL(9,2)"


def read_file_contents(directory: Path, pattern: str) -> Counter:
    files = filter(Path.is_file, directory.rglob(pattern))
    return Counter(
        (file.parent.relative_to(directory), file.read_bytes()) for file in files
    )


def test_write_csv_matches_spark_writer_without_sidecar_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landed_files, "MAX_ROWS_PER_CSV", 2)
    notes = ["", None, ' two\r\n"lines" ', "#ñ,\\", "x"]
    shops = ["north/1 + 50%", "a=b:[c]{d}^\t'#", None]
    rows = (
        (shop, note, "2021-01-04T01:02:03", "1.50") for shop in shops for note in notes
    )
    df = make_df(spark, ROW_SCHEMA, *rows, ("blank", None, None, None))
    writer = df.write.options(**CSV_DIALECT, lineSep="\n", maxRecordsPerFile=2)
    writer.partitionBy("shop").csv(str(tmp_path / "spark"))
    write_csv(df, str(tmp_path / "own"), ["shop"])
    assert read_file_contents(tmp_path / "own", "*") == read_file_contents(
        tmp_path / "spark", "part-*.csv"
    )


def test_failed_write_publishes_no_files(spark, tmp_path):
    (tmp_path / "shop=b").write_text("")
    df = make_df(spark, "shop STRING, n INT", ("a", 1), ("b", 2))
    with pytest.raises((Py4JJavaError, PySparkException), match="FileExistsError"):
        write_csv(df, str(tmp_path), ["shop"])
    assert list_files(spark, str(tmp_path / "shop=a")).isEmpty()


def test_listing_many_files_uses_few_partitions(spark, tmp_path, set_conf):
    parallelism = spark.sparkContext.defaultParallelism
    set_conf("spark.sql.files.maxPartitionBytes", "4m")
    for i in range(5 * parallelism):
        (tmp_path / f"{i}.csv").write_text("n\n")
    files_df = list_files(spark, str(tmp_path))
    assert files_df.count() == 5 * parallelism
    assert files_df.rdd.getNumPartitions() <= 2 * parallelism
