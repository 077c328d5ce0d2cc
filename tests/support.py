"""Helpers for building test DataFrames and comparing results."""

import json
import os
import tempfile
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nightload.plans.audit import read_open_messages, refusals
from nightload.plans.extract import TABLE_LIST_SCHEMA
from nightload.schemas import SCHEMAS
from nightload.session import build_session
from nightload.sources.literals import create_literal_df
from nightload.sources.manifest import ENTRY_KEYS
from nightload.sources.store import TableStore


def local_session() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of jobs that are too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="catalog-"),
    }
    return build_session("local[*]", spark_conf)


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Build a DataFrame from tuples. Dates, timestamps and decimals may be given as strings."""
    columns = create_literal_df(spark, [], schema).columns
    return create_literal_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build a DataFrame with a standard table's schema, filling omitted columns with null."""
    return create_literal_df(spark, rows, SCHEMAS[name])


def make_service_df(
    spark: SparkSession, name: str, columns: str, *rows: tuple
) -> DataFrame:
    """Build a standard table's DataFrame for service ``a`` from values for the given columns."""
    records = (
        {"service_id": "a"} | dict(zip(columns.split(), row, strict=True))
        for row in rows
    )
    return table(spark, name, *records)


def items(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a ``pos_items`` DataFrame from ``(service_id, sync_id, sale_date)`` tuples."""
    columns = ("service_id", "sync_id", "sale_date")
    return table(spark, "pos_items", *(dict(zip(columns, row)) for row in rows))


def seed_services(
    warehouse: TableStore, *services: dict, stores: Sequence[str] = ()
) -> None:
    """Seed the warehouse's services and stores tables, defaulting the time zone to UTC."""
    spark = warehouse.spark
    defaults = {"timezone": "UTC"}
    warehouse.replace_all(
        {
            "services": table(
                spark, "services", *(defaults | service for service in services)
            ),
            "stores": table(
                spark, "stores", *(defaults | {"service_id": i} for i in stores)
            ),
        }
    )


def land(landing: TableStore, runs: Sequence[tuple], **batches: DataFrame) -> None:
    """Write batches and run metadata to the landing zone.

    Each run is given as ``(sync_id, service_id, {table: comment1})`` and dated 2021-01-04.
    """
    synced_at = "2021-01-04T22:00:00"
    sync_runs = [
        {"sync_id": i, "service_id": s, "synced_at_utc": synced_at} for i, s, _ in runs
    ]
    entries = [
        (i, name, comment) for i, _, tables in runs for name, comment in tables.items()
    ]
    run_tables = [
        {"row_id": row_id, "sync_id": i, "table_name": name, "comment1": comment}
        for row_id, (i, name, comment) in enumerate(entries)
    ]
    control_rows = {"sync_runs": sync_runs, "run_tables": run_tables}
    control_dfs = {
        name: table(landing.spark, name, *rows) for name, rows in control_rows.items()
    }
    landing.replace_all(batches | control_dfs)


def make_extract(
    extract_dir: Path,
    name: str,
    rows: DataFrame,
    comment: str = "",
    key: list[str] | None = None,
) -> TableStore:
    """Create a completed single-table extract with its refresh comment and declared key."""
    extract_store = TableStore(rows.sparkSession, str(extract_dir))
    run_tables_df = make_df(
        rows.sparkSession, TABLE_LIST_SCHEMA, (1, name, comment, "", key)
    )
    extract_store.replace_all({name: rows, "run_tables": run_tables_df})
    return extract_store


def read_service_states(warehouse: TableStore) -> DataFrame:
    return warehouse.read("services").select("service_id", "last_sync_id")


def open_refusals(warehouse: TableStore) -> DataFrame:
    return refusals(read_open_messages(warehouse))


def manifest(*entries: dict) -> str:
    """Build a JSON manifest. Entries default to active, and other omitted keys are left empty."""
    return json.dumps(
        [dict.fromkeys(ENTRY_KEYS, "") | {"active": "true"} | e for e in entries]
    )


def to_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, with dates, timestamps and decimals as strings."""

    def normalize(value):
        return (
            value
            if value is None or isinstance(value, int | float | str)
            else str(value)
        )

    return Counter(
        tuple(map(normalize, row)) for row in rows.select(*columns or "*").collect()
    )


def assert_rows(rows: DataFrame, *expected: tuple) -> None:
    assert to_multiset(rows) == Counter(expected)


def list_data_files(directory: str) -> set[str]:
    """List the Parquet files under a directory. A rewritten file always gets a new name."""
    root = Path(str(directory))
    return {str(file.relative_to(root)) for file in root.rglob("part-*.parquet")}


@contextmanager
def spoiled(*files: Path) -> Iterator[None]:
    """Temporarily corrupt files to detect whether a job reads or replaces them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in files:
        file.write_text("not Parquet")
    yield
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each standard table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result matches the SQL query's schema and rows, ignoring row order."""
    actual: pa.Table = result_df.toArrow()
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", actual)
        connection.execute(f"CREATE TABLE expected AS {sql}")
        schemas = [
            connection.execute(
                f"SELECT column_name, column_type FROM (DESCRIBE {side})"
            ).fetchall()
            for side in ("actual", "expected")
        ]
        assert schemas[0] == schemas[1], schemas
        for left, right in (("actual", "expected"), ("expected", "actual")):
            extra_rows = connection.execute(
                f"FROM {left} EXCEPT ALL FROM {right} LIMIT 5"
            ).fetchall()
            assert not extra_rows, f"only in {left}: {extra_rows}"
