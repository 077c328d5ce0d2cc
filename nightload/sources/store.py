"""A directory of Parquet tables: a warehouse, a landing area or a staging area."""

import math
import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nightload.session import run_concurrently
from nightload.sources.bundles import Bundles
from nightload.sources.definitions import DEFINITION_FILE, METADATA_DIR, Definition
from nightload.sources.layouts import BY_RUN, PARTITION_COLUMN, Layout
from nightload.sources.locations import Location
from nightload.sources.widening import SchemaConflictError, cast_to_schema

MAX_ROWS_PER_FILE = 5_000_000
# A write with more runs than this is stored as one bundle instead of one partition per run.
MAX_RUN_PARTITIONS = 32
# A partition counts as compacted if it has at least this many bytes and only a few small files.
MIN_COMPACT_BYTES = 256 << 10
SMALL_FILE_BYTES, MAX_SMALL_FILES = 4 << 20, 4
TABLE_SUFFIX = ".parquet"
PLACEHOLDERS_DIR = "_stand_ins"


def is_table_name(name: str) -> bool:
    """Validate a table name. Names come from manifests, so they must not allow path traversal."""
    return re.fullmatch(r"[A-Za-z][A-Za-z0-9_$]*", name) is not None


class TableStore:
    """Reads and writes tables under one root, each stored in ``<root>/<name>.parquet``.

    Rows are replaced with Spark's dynamic partition overwrite, which swaps partitions only after
    all tasks have succeeded. A failed write therefore leaves the old rows readable, and a table can
    be overwritten from its own rows. Each table's ``Definition`` is stored in a small JSON file.
    Only one job may write at a time.
    """

    def __init__(self, spark: SparkSession, root: str | Location):
        self.spark = spark
        self.root = root if isinstance(root, Location) else Location(spark, root)

    def location(self, name: str) -> Location:
        if not is_table_name(name):
            raise ValueError(f"not a table name: {name!r}")
        return self.root / f"{name}{TABLE_SUFFIX}"

    def exists(self, name: str) -> bool:
        """Return whether the store has finished creating the table."""
        return (self._home(name) / DEFINITION_FILE).exists()

    def names(self) -> list[str]:
        """List all readable tables, including those written by other tools."""
        table_dirs = (
            child for child in self.root.children() if child.endswith(TABLE_SUFFIX)
        )
        return list(
            filter(
                is_table_name,
                (child.removesuffix(TABLE_SUFFIX) for child in table_dirs),
            )
        )

    def tables(self) -> list[str]:
        """List the tables created by the store."""
        return list(filter(self.exists, self.names()))

    def columns(self, name: str) -> list[str]:
        """Return a table's lowercase column names. Store-managed tables need no file listing."""
        schema = (
            self.schema(name) if self.exists(name) else self._read_plain(name).schema
        )
        return [column.lower() for column in schema.names]

    def schema(self, name: str) -> StructType:
        return self._definition(name).schema

    def layout(self, name: str) -> Layout:
        return self._definition(name).layout

    def widened(self, name: str, incoming_schema: StructType) -> StructType:
        """Return the table's schema with new columns appended. Existing types may only widen."""
        definition = self._definition(name)
        return definition.layout.widen(name, definition.schema, incoming_schema)

    def partitions_of(self, name: str, rows: DataFrame) -> set[str]:
        """Return the partitions that the rows belong to, upcasting any narrower types first."""
        return self.layout(name).partitions_of(
            cast_to_schema(rows, self.widened(name, rows.schema))
        )

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table or selected partitions. Parquet written by other tools is read as is.

        Only the requested partitions are listed, so the cost is independent of the table's size.
        """
        if not self.exists(name):
            return self._read_plain(name)
        if partitions is None:
            return self.scan(name)()
        table_dir = self.location(name)
        definition = self._definition(name)
        # A table without split_by is read as a whole, and the temporary copy made by a relayout
        # stores its partition values in columns rather than directory names.
        if not definition.layout.split_by or self._home(name).path != table_dir.path:
            return self.read_where(name, definition.layout.in_partitions(partitions))
        folders = (table_dir / partition for partition in sorted(set(partitions)))
        reader = self._tagged_reader(definition).option("basePath", table_dir.path)
        rows = reader.parquet(*(folder.path for folder in folders if folder.exists()))
        return rows.selectExpr(*(f"`{column}`" for column in definition.schema.names))

    def read_where(self, name: str, condition: Column) -> DataFrame:
        """Read rows matching a condition, which may reference partition columns as strings."""
        return self.scan(name)(condition)

    def read_service(self, name: str, service_id: str) -> DataFrame:
        """Read one service's rows, pruning other buckets if the table is bucketed by service."""
        layout = self.layout(name)
        condition = F.col("service_id") == service_id
        if column := layout.service_column:
            service_df = self.spark.range(1).select(
                F.lit(service_id).alias("service_id")
            )
            condition &= F.col(column) == str(
                layout.tag(service_df, column).first()[column]
            )
        return self.read_where(name, condition)

    def scan(self, name: str) -> Callable[..., DataFrame]:
        """List a table's files once and return a reader taking an optional ``read_where`` filter."""
        tagged_df = self.read_tagged(name)
        data_columns = [f"`{column}`" for column in self.schema(name).names]
        return lambda condition="true": tagged_df.filter(condition).selectExpr(
            *data_columns
        )

    def read_tagged(self, name: str) -> DataFrame:
        """Read a table, including its derived partition columns as strings."""
        definition = self._definition(name)
        bundles = self.bundles(name)
        rows = self._tagged_reader(definition).parquet(self._home(name).path)
        if definition.layout.numbered_by != BY_RUN or not bundles.exist():
            return rows
        run_id = F.col("sync_id").cast("string")
        index_df = bundles.current().select(run_id.alias(PARTITION_COLUMN), "bundle")
        rows = rows.join(index_df, PARTITION_COLUMN, "left_anti").to(rows.schema)
        for bundle_id in bundles.numbers(index_df):
            bundle_df = self.spark.read.schema(definition.schema).parquet(
                bundles.location(bundle_id).path
            )
            runs_df = index_df.filter(F.col("bundle") == bundle_id)
            rows = rows.unionByName(
                bundle_df.withColumn(PARTITION_COLUMN, run_id).join(
                    runs_df, PARTITION_COLUMN, "left_semi"
                )
            )
        return rows

    def bundles(self, name: str) -> Bundles:
        return Bundles(self.location(name))

    def compact_folders(self, name: str) -> set[str]:
        """Return the partitions that do not need compaction."""
        files_df = self.spark.read.load(
            self._home(name).path, "binaryFile", recursiveFileLookup=True
        )
        depth = len(self.layout(name).columns)
        partition = F.substring_index(
            F.substring_index("path", "/", -depth - 1), "/", depth
        )
        is_compact = F.expr(f"""sum(length) >= {MIN_COMPACT_BYTES}
                AND count_if(length < {SMALL_FILE_BYTES}) <= {MAX_SMALL_FILES}""")
        return {
            row[0]
            for row in files_df.groupBy(partition).agg(is_compact).collect()
            if row[1]
        }

    def load_numbers(self, name: str) -> list[int]:
        """List the load numbers of a table without ``split_by`` columns."""
        folders = (child.partition("=") for child in self.location(name).children())
        return [
            int(number) for column, _, number in folders if column == PARTITION_COLUMN
        ]

    def read_loads(self, name: str, numbers: Collection[int]) -> DataFrame:
        """Read loads written by ``put``, by number. Other loads are listed only if bundles exist."""
        if self.bundles(name).exist():
            return self.read_where(
                name, F.col(PARTITION_COLUMN).isin([str(number) for number in numbers])
            )
        existing_numbers = sorted(set(numbers).intersection(self.load_numbers(name)))
        paths = (
            (self.location(name) / f"{PARTITION_COLUMN}={number}").path
            for number in existing_numbers
        )
        return self.spark.read.schema(self.schema(name)).parquet(*paths)

    def discover(self, name: str) -> DataFrame:
        """Read a table using the merged schema of its files."""
        reader = self.spark.read.option("mergeSchema", True)
        return reader.parquet(self.location(name).path).drop(PARTITION_COLUMN)

    def create(self, name: str, rows: DataFrame, layout: Layout = Layout()) -> None:
        """Create a table if it does not exist."""
        if not self.exists(name):
            self.replace(name, rows, layout)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout = Layout(),
        partitions: Collection[str] | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the whole table, or only ``partitions``, with ``rows``.

        An existing table keeps its layout. A partial overwrite also keeps any columns missing from
        ``rows``. Set ``arranged`` to skip the shuffle for rows that went through ``Layout.arrange``
        before they were staged.
        """
        self.recover(name)
        self._replace(name, rows, layout, partitions, arranged)

    def rewrite(
        self,
        name: str,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to their rows.

        The result is staged first. If the application stops while partitions are being swapped,
        the table's next write, or ``recover``, completes the swap.
        """
        self.recover(name)
        if partitions:
            rows = transform(self.read(name, partitions))
            rows = cast_to_schema(rows, self.widened(name, rows.schema))
            self._stage_and_swap(name, self.layout(name).arrange(rows), partitions)
            self.split_ranges(name, partitions)

    def renew(self, name: str, rows: DataFrame) -> None:
        """Create or overwrite a table without ``split_by``, with the crash safety of ``rewrite``."""
        if self.exists(name):
            self.rewrite(name, [f"{PARTITION_COLUMN}=0"], lambda _: rows)
        else:
            self.replace(name, rows)

    def merge_loads(self, name: str, load_number: int, rows: DataFrame) -> None:
        """Compact a table into one load of ``rows`` read from it, as safely as ``rewrite``."""
        self._stage_and_swap(
            name,
            rows.withColumn(PARTITION_COLUMN, F.lit(load_number)),
            [f"{PARTITION_COLUMN}={load_number}"],
        )

    def split_ranges(self, name: str, partitions: Collection[str]) -> None:
        """Split any oversized key ranges in ``partitions`` to about half the size limit."""
        old_layout = new_layout = self.layout(name)
        if old_layout.per != "range" or old_layout.service_buckets > 1:
            return
        sizes = {
            partition: (self.location(name) / partition).size()
            for partition in sorted(partitions)
        }
        oversized = [
            partition
            for partition, size in sizes.items()
            if size > old_layout.folder_bytes
        ]
        for partition in oversized:
            num_splits = math.ceil(2 * sizes[partition] / old_layout.folder_bytes)
            new_layout = new_layout.with_split(
                partition, self.read(name, [partition]), num_splits
            )
        if new_layout != old_layout:
            self._stage_and_swap(
                name,
                new_layout.arrange(self.read(name, oversized)),
                oversized,
                new_layout,
            )

    def relayout(self, name: str, layout: Layout) -> None:
        """Rewrite a table with a different layout.

        The rows are first written to a temporary copy; a failure up to that point leaves the table
        unchanged. Reads then use the copy until the table directory is fully rewritten. After a
        failure, the next write or ``recover`` completes the rewrite.
        """
        self.recover(name)
        rows = self.read(name)
        temp_dir = self.root / PLACEHOLDERS_DIR / name
        schema, layout = layout.widen(
            name, self.schema(name), StructType()
        ), layout.fitted(rows)
        string_casts = {
            column: F.col(column).cast("string") for column in layout.derived_columns
        }
        layout.arrange(rows).withColumns(string_casts).write.parquet(
            temp_dir.path, mode="overwrite"
        )
        Definition(schema, layout).write(temp_dir)
        self._stand_in_switch(name).replace_json({"in_use": True})
        self.recover(name)
        # Truncate the temporary copy, which would otherwise double the table's storage.
        self.spark.range(0).write.parquet(temp_dir.path, mode="overwrite")

    def recover(self, name: str) -> None:
        """Complete a ``rewrite`` or ``relayout`` that was interrupted after staging its rows."""
        table_dir = self.location(name)
        if self._home(name).path != table_dir.path:
            definition = self._definition(name)
            writer = _create_writer(self.read_tagged(name)).option(
                "partitionOverwriteMode", "static"
            )
            writer.mode("overwrite").partitionBy(*definition.layout.columns).parquet(
                table_dir.path
            )
            definition.write(table_dir)
            self._stand_in_switch(name).replace_json({})
        metadata_dir = table_dir / METADATA_DIR
        if (metadata_dir / "swap.json").exists() and (
            swap := (metadata_dir / "swap.json").read_json()
        ):
            layout = replace(self.layout(name), ranges=swap.get("ranges", {}))
            self._define(name, self.schema(name), layout)
            reader = self.spark.read.schema(StructType.fromJson(swap["schema"]))
            staged_df = reader.parquet((metadata_dir / "staged").path)
            self._replace(name, staged_df, layout, swap["partitions"], arranged=True)
            (metadata_dir / "swap.json").replace_json({})

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Fully overwrite several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def append(self, name: str, rows: DataFrame, layout: Layout = Layout()) -> None:
        """Append rows, creating the table if needed. New columns are added without a rewrite."""
        if not self.exists(name):
            self.replace(name, rows, layout)
            return
        self.recover(name)
        layout = self._numbered(name, "")
        self._define(name, self.widened(name, rows.schema), layout)
        rows = cast_to_schema(rows, self.schema(name))
        # Committing to a directory also commits any uncommitted files left by a crashed application.
        # Append to a new partition where the layout allows it; otherwise check for such files.
        if not layout.split_by:
            partition = (
                f"{PARTITION_COLUMN}={max(self.load_numbers(name), default=0) + 1}"
            )
            self._write_folder(
                name, partition, layout.arrange(rows).drop(PARTITION_COLUMN)
            )
        elif (uncommitted_dir := self.location(name) / "_temporary").exists():
            raise FileExistsError(
                f"an unfinished append left {uncommitted_dir}; remove it first"
            )
        else:
            writer = (
                _create_writer(layout.arrange(rows))
                .mode("append")
                .partitionBy(*layout.columns)
            )
            writer.parquet(self.location(name).path)

    def put(
        self, name: str, load_number: int, rows: DataFrame, numbered_by: str = ""
    ) -> None:
        """Write one numbered load to a table. Reusing a number overwrites that load.

        All loads in a table must use the same ``numbered_by`` scheme, or colliding numbers would
        overwrite each other.
        """
        definition = self._with_load(name, rows.schema, numbered_by)
        self._write_folder(name, f"{PARTITION_COLUMN}={load_number:d}", rows)
        if numbered_by == BY_RUN:
            self.bundles(name).supersede(
                self.spark.range(1).withColumn("sync_id", F.lit(load_number))
            )
        definition.write(self.location(name))

    def put_runs(self, name: str, rows: DataFrame, empty_runs_df: DataFrame) -> None:
        """``put`` multiple runs in a single write, each numbered by its ``sync_id``.

        Up to ``MAX_RUN_PARTITIONS`` runs get a partition each; more are written as one bundle. Spark
        does not create empty partitions, so in the first case each empty run gets a row of nulls.
        """
        definition = self._with_load(name, rows.schema, BY_RUN)
        tagged_df = rows.withColumn(PARTITION_COLUMN, F.col("sync_id")).unionByName(
            empty_runs_df.select(F.col("sync_id").alias(PARTITION_COLUMN)),
            allowMissingColumns=True,
        )
        runs_df = tagged_df.select(F.col(PARTITION_COLUMN).alias("sync_id")).distinct()
        if runs_df.count() > MAX_RUN_PARTITIONS:
            self.bundles(name).add(rows, empty_runs_df)
        else:
            self._overwrite_folders(
                name, tagged_df.hint("rebalance", PARTITION_COLUMN), definition.layout
            )
            self.bundles(name).supersede(runs_df)
        definition.write(self.location(name))

    def _with_load(self, name: str, schema: StructType, numbered_by: str) -> Definition:
        """Prepare a table for a numbered load and return the definition to save afterwards."""
        if not self.exists(name):
            self._claim(name)
            return Definition(schema, Layout(numbered_by=numbered_by))
        self.recover(name)
        layout = self._numbered(name, numbered_by)
        try:
            return Definition(self.widened(name, schema), layout)
        except SchemaConflictError:
            # Column types may differ between runs. Validating them is left to the sync.
            if numbered_by != BY_RUN:
                raise
            return self._definition(name)

    def _stage_and_swap(
        self,
        name: str,
        arranged: DataFrame,
        partitions: Collection[str],
        layout: Layout | None = None,
    ) -> None:
        metadata_dir = self.location(name) / METADATA_DIR
        arranged.write.parquet((metadata_dir / "staged").path, mode="overwrite")
        swap = {
            "partitions": sorted(partitions),
            "schema": arranged.schema.jsonValue(),
            "ranges": asdict((layout or self.layout(name)).ranges),
        }
        (metadata_dir / "swap.json").replace_json(swap)
        self.recover(name)

    def _numbered(self, name: str, numbered_by: str) -> Layout:
        layout = self.layout(name)
        if layout.numbered_by != numbered_by:
            expected, actual = (
                scheme or "write" for scheme in (layout.numbered_by, numbered_by)
            )
            raise ValueError(
                f"{name} is numbered by {expected}, so it can't take a {actual}"
            )
        return layout

    def _tagged_reader(self, definition: Definition) -> DataFrameReader:
        partition_fields = [
            StructField(column, StringType())
            for column in definition.layout.derived_columns
        ]
        return self.spark.read.schema(
            StructType(definition.schema.fields + partition_fields)
        )

    def _read_plain(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name).path)

    def _replace(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout,
        partitions: Collection[str] | None,
        arranged: bool,
    ) -> None:
        table_exists = self.exists(name)
        layout = self.layout(name) if table_exists else layout.fitted(rows)
        schema = rows.drop(*layout.derived_columns).schema if arranged else rows.schema
        if not table_exists:
            schema = layout.widen(name, StructType(), schema)
            self._claim(name)
        elif partitions is None:
            layout = replace(layout, numbered_by="")
        else:
            # Save the widened schema first: it can read the old files, but not vice versa.
            schema = self.widened(name, schema)
            self._define(name, schema, layout)
        is_partial = partitions is not None and bool(layout.split_by)
        if arranged and is_partial:
            self._swap_staged(name, rows, layout, partitions)
        else:
            rows = rows if arranged else layout.arrange(cast_to_schema(rows, schema))
            self._swap_listed(name, rows, layout, partitions if is_partial else None)
        self._define(name, schema, layout)

    def _swap_staged(
        self,
        name: str,
        staged_df: DataFrame,
        layout: Layout,
        partitions: Collection[str],
    ) -> None:
        """Swap in staged rows. Their partitions are cheap to compute, avoiding a table listing."""
        get_written_partitions = partial(layout.partitions_of_tagged, staged_df)
        # The write sorts by partition anyway, and a partition's rows may span several staged files.
        sorted_df = staged_df.sortWithinPartitions(*layout.columns, *layout.sort_by)
        write = partial(self._overwrite_folders, name, sorted_df, layout)
        written, _ = run_concurrently(self.spark, [get_written_partitions, write])
        skipped = set(partitions) - written
        stale = [
            partition
            for partition in skipped
            if (self.location(name) / partition).exists()
        ]
        self._empty_folders(name, stale, staged_df.drop(*layout.columns))

    def _swap_listed(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout,
        partitions: Collection[str] | None,
    ) -> None:
        old_files = self._files(name, layout)
        if partitions is not None:
            old_files = {
                partition: old_files[partition]
                for partition in partitions
                if partition in old_files
            }
        if old_files or layout.split_by:
            self._overwrite_folders(name, rows, layout)
        else:
            self._write_folder(
                name, f"{PARTITION_COLUMN}=0", rows.drop(PARTITION_COLUMN)
            )
        if old_files:
            skipped = [
                partition
                for partition, _ in old_files.items()
                & self._files(name, layout).items()
            ]
            self._empty_folders(name, skipped, rows.drop(*layout.columns))

    def _overwrite_folders(self, name: str, rows: DataFrame, layout: Layout) -> None:
        """Run a dynamic partition overwrite. Partitions that get no rows keep their old files."""
        writer = _create_writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").partitionBy(*layout.columns).parquet(
            self.location(name).path
        )

    def _empty_folders(
        self, name: str, folders: Collection[str], template_df: DataFrame
    ) -> None:
        truncate = partial(self._write_folder, name, rows=template_df.limit(0))
        run_concurrently(self.spark, [partial(truncate, folder) for folder in folders])

    def _write_folder(self, name: str, partition: str, rows: DataFrame) -> None:
        _create_writer(rows).mode("overwrite").parquet(
            (self.location(name) / partition).path
        )

    def _files(self, name: str, layout: Layout) -> dict[str, str]:
        """Map each partition with data files to its last file name. Spark lists them in parallel."""
        files_df = self.spark.read.load(self.location(name).path, "binaryFile")
        paths = (file.split("/") for file in sorted(files_df.inputFiles()))
        return {
            "/".join(path[-1 - len(layout.columns) : -1]): path[-1] for path in paths
        }

    def _claim(self, name: str) -> None:
        """Mark a new table directory as store-managed, refusing to overwrite external files."""
        metadata_dir = self.location(name) / METADATA_DIR
        if self.location(name).exists() and not metadata_dir.exists():
            raise FileExistsError(
                f"{self.location(name)} was not written by this library"
            )
        metadata_dir.make_folder()

    def _stand_in_switch(self, name: str) -> Location:
        return self.root / PLACEHOLDERS_DIR / f"{name}.json"

    def _home(self, name: str) -> Location:
        """Return the read location: the table directory, or its temporary copy during a relayout."""
        table_dir = self.location(name)
        marker = self._stand_in_switch(name)
        return (
            self.root / PLACEHOLDERS_DIR / name
            if marker.exists() and marker.read_json()
            else table_dir
        )

    def _definition(self, name: str) -> Definition:
        active_dir = self._home(name)
        if not (active_dir / DEFINITION_FILE).exists():
            raise FileNotFoundError(f"{active_dir} is no table that this library wrote")
        return Definition.read(active_dir)

    def _define(self, name: str, schema: StructType, layout: Layout) -> None:
        Definition(schema, layout).write(self.location(name))


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
