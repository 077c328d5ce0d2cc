"""Table partitioning and sort order within files."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from nightload.operators.joins import null_safe_join
from nightload.sources.key_ranges import KeyRanges
from nightload.sources.locations import Location
from nightload.sources.widening import SchemaConflictError, widen

PARTITION_COLUMN = "table_part"
BUCKET_COLUMN = "service_bucket"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_TYPES = {"date", "tinyint", "smallint", "int", "bigint"}
# The ``numbered_by`` value for tables that store one run's batch per partition.
BY_RUN = "run"
# Broadcast placement tables up to this size to avoid shuffling the tables they are joined to.
MAX_BROADCAST_PLACEMENT_BYTES = 8 << 20


@dataclass(frozen=True)
class Layout:
    """A table's partitioning scheme. Writes overwrite whole partitions.

    Attributes:
        split_by: The columns that determine a row's partition. If empty, there is one partition.
        per: The partitioning strategy.
            ``value``: by the values of date or integer columns, like Spark's ``partitionBy``.
            ``day`` or ``month``: by the day or month of a date or timestamp column.
            ``text``: by the values of string columns. The directory is named after their hash,
            since strings can be too long or contain characters that are unsafe in a path.
            ``hash``: by key hash into ``folders`` partitions, so that updating a few keys rewrites
            only a few partitions.
            ``range``: by key range, so that updates to adjacent keys, such as a service's latest,
            hit the same partition. The initial load is split into ``folders`` equal ranges. A range
            that exceeds ``folder_bytes`` is split again, unless the table is bucketed.
        sort_by: Sort order within files, so that lookups can skip row groups using statistics.
        clustered: Give files disjoint ranges of ``sort_by``, at the cost of a sampling pass.
        service_buckets: The number of service buckets per partition, so that a service's run
            rewrites only its own bucket of each date or period.
        numbered_by: For a table of numbered loads, what the load numbers identify.
        placement: Path to a table mapping services to buckets. Unlisted services are hashed.
        reserved_buckets: The number of leading buckets reserved for explicitly assigned services.
        task_rows: Target rows per task, for skewed partitions. If set, a write counts its rows
            first and repartitions them so that each task sorts about this many.
    """

    split_by: tuple[str, ...] = ()
    per: str = "value"
    folders: int = 8
    sort_by: tuple[str, ...] = ()
    clustered: bool = False
    service_buckets: int = 1
    numbered_by: str = ""
    folder_bytes: int = 1 << 30
    ranges: KeyRanges = KeyRanges()
    placement: str = ""
    reserved_buckets: int = 0
    task_rows: int = 0

    def __post_init__(self):
        object.__setattr__(self, "split_by", tuple(self.split_by))
        object.__setattr__(self, "sort_by", tuple(self.sort_by))
        if isinstance(self.ranges, dict):
            object.__setattr__(self, "ranges", KeyRanges(**self.ranges))
        if self.per not in ("value", "day", "month", "text", "hash", "range"):
            raise ValueError(f"there are no folders per {self.per!r}")
        if self.per in ("day", "month") and len(self.split_by) != 1:
            raise ValueError(f"folders per {self.per} need exactly one column")
        if min(self.folders, self.service_buckets) < 1:
            raise ValueError("a table needs at least one folder and one bucket")
        if self.service_buckets > 1 and not self.split_by:
            raise ValueError(
                "buckets divide folders; to split by service alone, hash service_id"
            )

    @classmethod
    def hashed(cls, *columns: str, folders: int = 8) -> "Layout":
        return cls(columns, per="hash", folders=folders, sort_by=columns)

    @classmethod
    def ranged(cls, *columns: str, folders: int = 8) -> "Layout":
        return cls(columns, per="range", folders=folders, sort_by=columns)

    def fitted(self, rows: DataFrame) -> "Layout":
        """Return this layout with initial key ranges computed from ``rows``, if still needed."""
        if self.per != "range" or self.ranges.key_type:
            return self
        full_range = KeyRanges.whole(rows.select(*self.split_by).schema, self.split_by)
        return replace(
            self, ranges=full_range.split(0, rows, self.split_by, self.folders)
        )

    def with_split(self, partition: str, rows: DataFrame, num_splits: int) -> "Layout":
        """Return this layout with one partition's key range split evenly by row count."""
        range_id = int(partition.removeprefix(f"{PARTITION_COLUMN}="))
        return replace(
            self, ranges=self.ranges.split(range_id, rows, self.split_by, num_splits)
        )

    def widen(
        self, table_name: str, stored_schema: StructType, incoming_schema: StructType
    ) -> StructType:
        """Merge the stored and incoming schemas and validate the partition column types."""
        # Widening a type changes its hash, which would map existing rows to different partitions.
        hash_columns = self.split_by if self.per in ("hash", "text") else ()
        schema = widen(table_name, stored_schema, incoming_schema, fixed=hash_columns)
        types = {field.name: field.dataType.simpleString() for field in schema}
        for column in self.own_columns:
            if types.get(column) not in PARTITION_TYPES:
                raise SchemaConflictError(
                    f"{table_name}.{column} is no date or integer to name folders by"
                )
        return schema

    @property
    def own_columns(self) -> tuple[str, ...]:
        """The table columns stored in partition paths rather than in the data files."""
        return self.split_by if self.per == "value" else ()

    @property
    def decided_by(self) -> tuple[str, ...]:
        """The table columns that determine a row's partition."""
        return (
            (*self.split_by, "service_id")
            if self.service_buckets > 1
            else self.split_by
        )

    @property
    def derived_columns(self) -> dict[str, str]:
        """The partition columns outside the table schema, mapped to their SQL expressions."""
        key_sql = ", ".join(f"`{column}`" for column in self.split_by)
        transforms = {
            "day": f"to_date({key_sql})",
            "month": f"trunc({key_sql}, 'month')",
            "text": f"xxhash64({key_sql})",
            "hash": f"pmod(xxhash64({key_sql}), {self.folders:d})",
            "range": self.ranges.number_sql(self.split_by),
        }
        derived = (
            {}
            if self.own_columns
            else {PARTITION_COLUMN: transforms[self.per] if self.split_by else "0"}
        )
        if self.service_buckets > 1:
            num_hash_buckets = self.service_buckets - self.reserved_buckets
            derived[BUCKET_COLUMN] = (
                f"{self.reserved_buckets:d} + pmod(xxhash64(service_id), {num_hash_buckets:d})"
            )
        return derived

    @property
    def service_column(self) -> str | None:
        """The partition column derived solely from ``service_id``, if any."""
        if self.service_buckets > 1:
            return BUCKET_COLUMN
        return (
            PARTITION_COLUMN
            if (self.split_by, self.per) == (("service_id",), "hash")
            else None
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that Spark partitions the files by."""
        return (*self.own_columns, *self.derived_columns)

    @property
    def _partition_sql(self) -> str:
        segments = (
            f"'{c}=' || coalesce(string(`{c}`), '{NULL_PARTITION}')"
            for c in self.columns
        )
        return f"concat_ws('/', {', '.join(segments)})"

    @property
    def partition(self) -> Column:
        """A row's partition path relative to the table root. Requires the columns from ``tag``."""
        return F.expr(self._partition_sql)

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a predicate on the partition columns that prunes scans to the given partitions."""
        if not (partitions and self.split_by):
            return F.lit(bool(partitions))
        names = ", ".join(f"'{name}'" for name in sorted(partitions))
        return F.expr(f"{self._partition_sql} IN ({names})")

    def placed_services(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"service_id STRING, {BUCKET_COLUMN} INT").parquet(
            self.placement
        )

    def tag(self, rows: DataFrame, only_column: str | None = None) -> DataFrame:
        """Add all derived partition columns, or just ``only_column`` if given."""
        derived = self.derived_columns
        partition_exprs = {
            name: F.expr(derived[name])
            for name in ([only_column] if only_column else derived)
        }
        if self.placement and BUCKET_COLUMN in partition_exprs:
            placement_df = self.placed_services(rows.sparkSession).toDF(
                "service_id", "_placed"
            )
            if (
                Location(rows.sparkSession, self.placement).size()
                <= MAX_BROADCAST_PLACEMENT_BYTES
            ):
                placement_df = F.broadcast(placement_df)
            rows = null_safe_join(rows, placement_df, ["service_id"], "left")
            partition_exprs[BUCKET_COLUMN] = F.coalesce(
                "_placed", partition_exprs[BUCKET_COLUMN]
            )
        return rows.withColumns(partition_exprs).drop("_placed")

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions the rows belong to. Only their paths are collected to the driver."""
        return self.partitions_of_tagged(self.tag(rows))

    def partitions_of_tagged(self, rows: DataFrame) -> set[str]:
        """Like ``partitions_of``, for ``tag`` output. Builds paths per partition, not per row."""
        partitions_df = rows.select(
            *(f"`{column}`" for column in self.columns)
        ).distinct()
        return {row[0] for row in partitions_df.select(self.partition).collect()}

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add partition columns, shuffle and sort for writing. Large partitions span several tasks."""
        rows = self.tag(rows)
        partition_columns = self.columns if self.split_by else ()
        if self.clustered:
            rows = rows.repartitionByRange(*partition_columns, *self.sort_by)
        elif partition_columns and self.task_rows:
            rows = self._dealt_by_size(rows)
        elif partition_columns:
            rows = rows.hint("rebalance", *partition_columns)
        return (
            rows.sortWithinPartitions(*self.columns, *self.sort_by)
            if self.sort_by
            else rows
        )

    def _dealt_by_size(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows, salting skewed partitions with a row hash.

        Salting is needed because AQE can't split one map task's output for a single partition.
        Only the partitions that need multiple tasks are collected to the driver.
        """
        is_skewed = F.col("count") > self.task_rows
        skew_entry = F.when(
            is_skewed, F.struct("folder", F.ceil(F.col("count") / self.task_rows))
        )
        counts_df = (
            rows.groupBy(*self.columns).count().withColumn("folder", self.partition)
        )
        total_rows, skewed_partitions = counts_df.select(
            F.sum("count"), F.collect_list(skew_entry)
        ).first()
        salt = F.lit(0)
        if skewed_partitions:
            entries_sql = ", ".join(
                f"'{partition}', {count}" for partition, count in skewed_partitions
            )
            salt_counts = F.expr(
                f"inline(map_entries(map({entries_sql}))) AS (_folder, _shares)"
            )
            salt_counts = F.broadcast(rows.sparkSession.range(1).select(salt_counts))
            hash_columns = (
                f"`{f.name}`" for f in rows.schema if isinstance(f.dataType, AtomicType)
            )
            salt = F.pmod(F.xxhash64(*hash_columns), "_shares")
            rows = rows.join(salt_counts, self.partition == F.col("_folder"), "left")
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(parallelism, (total_rows or 0) // self.task_rows + 1)
        return rows.repartition(num_tasks, *self.columns, salt).drop(
            "_folder", "_shares"
        )
