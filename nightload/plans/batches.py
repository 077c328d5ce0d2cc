"""Read the batches for a sync's runs from the landing area or the quarantine."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.operators.merges import union_by_name
from nightload.operators.runs import CALL_KEYS
from nightload.plans.audit import AUDIT_CALLS, read_run_messages
from nightload.plans.holds import IS_HELD
from nightload.plans.tables import misfits_of, quarantine_of
from nightload.session import run_concurrently
from nightload.sources.landing import METADATA_TABLES
from nightload.sources.layouts import BY_RUN, PARTITION_COLUMN
from nightload.sources.literals import create_literal_df
from nightload.sources.receipts import has_receipts, read_receipts
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore

# Substrings of Spark errors that indicate incompatible schemas or corrupt files.
BAD_FILE_ERRORS = (
    "CANNOT_MERGE",
    "CANNOT_READ_FILE_FOOTER",
    "ChecksumException",
    "UNABLE_TO_INFER_SCHEMA",
)


@dataclass(frozen=True)
class Batches:
    """A superset of one table's rows for a job's runs.

    Attributes:
        parts: The rows, split into separate DataFrames by source schema.
        folders: For runs that land in their own partitions or in bundles, the ``sync_id`` of those
            found. When runs with receipts share a plain table, all count as found.
        receipts: The senders' receipts for these runs, if the landing area has any.
    """

    parts: list[DataFrame] = field(default_factory=list)
    folders: DataFrame | None = None
    receipts: DataFrame | None = None


def list_replicated_tables(store: TableStore, names: Iterable[str]) -> list[str]:
    """Return the given tables that have service and run id columns, excluding metadata tables."""
    return [
        n
        for n in names
        if n not in METADATA_TABLES and set(CALL_KEYS) <= set(store.columns(n))
    ]


class LandedBatches:
    """Reader for a landing area's current batches. Prunes partitions of tables stored by run."""

    def __init__(self, landing: TableStore):
        self.landing = landing
        self.tables = list_replicated_tables(landing, landing.names())
        partitioned_tables = filter(self._is_by_run, self.tables)
        self._folders = {
            name: set(landing.load_numbers(name)) for name in partitioned_tables
        }
        self._bundled = [
            name for name in self._folders if landing.bundles(name).exist()
        ]

    def unseen(
        self, pending_runs: DataFrame, warehouse: TableStore, scratch: Scratch
    ) -> list[DataFrame]:
        """Return call keys for at least the landed rows whose run is neither pending nor logged."""
        key_dfs = [
            self._read_whole(name) for name in self.tables if name not in self._folders
        ]
        if not self._folders:
            return key_dfs

        def filter_unseen_runs(runs: DataFrame) -> DataFrame:
            runs = runs.join(pending_runs, "sync_id", "left_anti")
            if warehouse.exists(AUDIT_CALLS):
                return runs.join(
                    read_run_messages(warehouse, runs), "sync_id", "left_anti"
                )
            return runs

        def read_call_keys(*paths: str) -> DataFrame:
            reader = self.landing.spark.read.schema("service_id STRING, sync_id BIGINT")
            return _normalise_batch_rows(
                reader.options(ignoreCorruptFiles=True).parquet(*paths)
            )

        if partition_ids := set().union(*self._folders.values()):
            unseen_ids = {
                row.sync_id
                for row in filter_unseen_runs(self._runs(partition_ids)).collect()
            }
            for name, sync_ids in self._folders.items():
                if paths := self._paths(name, sync_ids & unseen_ids):
                    key_dfs.append(read_call_keys(*paths))
        if self._bundled:
            bundle_logs = (
                self.landing.bundles(name)
                .current()
                .withColumn("table_name", F.lit(name))
                for name in self._bundled
            )
            entries = scratch.save(filter_unseen_runs(union_by_name(bundle_logs)))
            for name in self._bundled:
                bundles = self.landing.bundles(name)
                table_entries = entries.filter(F.col("table_name") == name)
                for bundle_no in bundles.numbers(table_entries):
                    call_keys = read_call_keys(
                        bundles.location(bundle_no).path
                    ).distinct()
                    bundle_entries = table_entries.filter(F.col("bundle") == bundle_no)
                    key_dfs.append(
                        call_keys.join(bundle_entries, "sync_id", "left_semi")
                    )
        return key_dfs

    def read(self, runs: DataFrame, scratch: Scratch) -> dict[str, Batches]:
        """Read each table's batches. Only ids of runs with a partition are collected."""
        spark, receipts = self.landing.spark, None
        if self._folders or self._shared:
            runs = scratch.save(runs.select(*CALL_KEYS))
            if has_receipts(self.landing):
                receipts = scratch.save(
                    read_receipts(self.landing).join(runs, CALL_KEYS, "left_semi")
                )
        tasks = [
            partial(self._read_runs, name, runs, receipts, scratch)
            for name in self._folders
        ]
        tasks += [
            partial(self._read_shared, n, runs, receipts, scratch) for n in self._shared
        ]
        batches = dict(
            zip([*self._folders, *self._shared], run_concurrently(spark, tasks))
        )
        return {
            name: batches.get(name) or Batches([self._read_whole(name)])
            for name in self.tables
        }

    @cached_property
    def _shared(self) -> list[str]:
        """Names of the tables that have receipts but store multiple runs in the same files."""
        names = [
            n for n in self.tables if n not in self._folders and self.landing.exists(n)
        ]
        if not (names and has_receipts(self.landing)):
            return []
        receipts = read_receipts(self.landing).filter(F.col("table_name").isin(names))
        return sorted(
            row.table_name for row in receipts.select("table_name").distinct().collect()
        )

    def _read_whole(self, name: str) -> DataFrame:
        """Read a full table. Skip corrupt files only if receipts can identify the affected runs."""
        if name not in self._shared:
            return _normalise_batch_rows(self.landing.read(name))
        reader = self.landing.spark.read.schema(self.landing.schema(name))
        rows = reader.options(ignoreCorruptFiles=True).parquet(
            self.landing.location(name).path
        )
        return _normalise_batch_rows(rows.drop(PARTITION_COLUMN))

    def _read_shared(
        self, name: str, runs: DataFrame, receipts: DataFrame, scratch: Scratch
    ) -> Batches:
        """Snapshot the runs' rows, so that validation and loading see the same data."""
        rows = self._read_whole(name)
        requested_runs = runs.select("sync_id").distinct()
        snapshot = scratch.save(
            rows.join(requested_runs, "sync_id", "left_semi").to(rows.schema)
        )
        return Batches(
            [snapshot], requested_runs, receipts.filter(F.col("table_name") == name)
        )

    def _read_runs(
        self, name: str, runs: DataFrame, receipts: DataFrame | None, scratch: Scratch
    ) -> Batches:
        """Snapshot the runs' files once, so that validation and loading see the same data."""
        if receipts is not None:
            receipts = receipts.filter(F.col("table_name") == name)
        if name not in self._bundled:
            return self._read_folders(name, runs, receipts, scratch)
        bundles, parts = self.landing.bundles(name), []
        requested = scratch.save(bundles.current().join(runs, "sync_id", "left_semi"))
        bundle_numbers = bundles.numbers(requested)
        is_opened = F.col("bundle").isin(bundle_numbers)
        excluded = (
            bundles.entries()
            .filter(is_opened)
            .join(requested, requested.columns, "left_anti")
        )
        excluded = scratch.save(excluded)
        for bundle_no in bundle_numbers:
            rows = self._try_read(
                [bundles.location(bundle_no).path], receipts is not None
            )
            if rows is not None:
                rows = _normalise_batch_rows(rows)
                run_rows = rows.join(
                    excluded.filter(F.col("bundle") == bundle_no),
                    "sync_id",
                    "left_anti",
                )
                parts.append(scratch.save(run_rows.to(rows.schema)))
            elif receipts is None:
                is_opened &= F.col("bundle") != bundle_no
        unbundled = self._read_folders(
            name, runs.join(requested, "sync_id", "anti"), receipts, scratch
        )
        found_runs = unbundled.folders.union(
            requested.filter(is_opened).select("sync_id")
        )
        return Batches([*parts, *unbundled.parts], found_runs, receipts)

    def _read_folders(
        self, name: str, runs: DataFrame, receipts: DataFrame | None, scratch: Scratch
    ) -> Batches:
        if not self._folders[name]:
            return Batches([], self._runs([]), receipts)
        runs = runs.join(self._runs(self._folders[name]), "sync_id", "left_semi")
        if receipts is None:
            runs = runs.withColumn("column_types", F.lit(""))
        else:
            runs = runs.join(receipts, CALL_KEYS, "left")
        run_schemas = runs.groupBy("sync_id").agg(
            F.max("column_types").alias("column_types")
        )
        parts, found_ids = [], set()
        for _, same_schema_ids in (
            run_schemas.groupBy("column_types").agg(F.collect_list("sync_id")).collect()
        ):
            sync_ids = sorted(self._folders[name].intersection(same_schema_ids))
            for readable_ids, rows in self._open(
                name, sync_ids, is_checked=receipts is not None
            ):
                parts.append(
                    scratch.save(_normalise_batch_rows(rows).hint("rebalance"))
                )
                found_ids.update(readable_ids)
            # Without a receipt to detect the lost rows, an unreadable partition must count as missing.
            if receipts is not None:
                found_ids.update(sync_ids)
        return Batches(parts, self._runs(found_ids), receipts)

    def _open(
        self, name: str, sync_ids: Sequence[int], is_checked: bool
    ) -> list[tuple[Sequence[int], DataFrame]]:
        """Read run partitions with their files' schemas, bisecting the list on schema conflicts.

        Partitions with no readable schema are omitted. A corrupt file is skipped only if
        ``is_checked`` is set, meaning its batch is later validated against a receipt.
        """
        if not sync_ids:
            return []
        if (
            rows := self._try_read(self._paths(name, sync_ids), is_checked)
        ) is not None:
            return [(sync_ids, rows)]
        halves = (
            (sync_ids[: len(sync_ids) // 2], sync_ids[len(sync_ids) // 2 :])
            if sync_ids[1:]
            else ()
        )
        return [part for half in halves for part in self._open(name, half, is_checked)]

    def _try_read(self, paths: Sequence[str], is_checked: bool) -> DataFrame | None:
        """Read Parquet paths, or return None if their schemas can't be read or merged."""
        reader = self.landing.spark.read.options(
            mergeSchema=True, ignoreCorruptFiles=is_checked
        )
        try:
            return reader.parquet(*paths)
        except (PySparkException, Py4JJavaError) as error:
            if not any(pattern in str(error) for pattern in BAD_FILE_ERRORS):
                raise
        return None

    def _paths(self, name: str, sync_ids: Iterable[int]) -> list[str]:
        return [
            (self.landing.location(name) / f"{PARTITION_COLUMN}={sync_id}").path
            for sync_id in sync_ids
        ]

    def _runs(self, sync_ids: Iterable[int]) -> DataFrame:
        return create_literal_df(
            self.landing.spark, [{"sync_id": n} for n in sync_ids], "sync_id BIGINT"
        )

    def _is_by_run(self, name: str) -> bool:
        return (
            self.landing.exists(name)
            and self.landing.layout(name).numbered_by == BY_RUN
        )


class QuarantinedBatches:
    """Rows rejected by jobs before ``job_no``, partitioned by job number."""

    def __init__(self, warehouse: TableStore, job_no: int):
        self.warehouse = warehouse
        self.job_no = job_no
        self._is_earlier = F.col(PARTITION_COLUMN).cast("bigint") < job_no

    def tables(self) -> list[str]:
        names = self.warehouse.tables()
        return list_replicated_tables(
            self.warehouse, (n for n in names if quarantine_of(n) in names)
        )

    def complete(
        self, landed: Mapping[str, Batches], names: Sequence[str]
    ) -> dict[str, Batches]:
        """Return the landed batches plus these tables' quarantined ones no longer in landing."""
        batches = dict(landed)
        for name in names:
            rows = self.warehouse.read_where(
                quarantine_of(name), self._is_earlier
            ).drop("reason")
            table_batches = landed.get(name, Batches())
            if table_batches.parts:
                landed_keys = union_by_name(
                    part.select(*CALL_KEYS) for part in table_batches.parts
                ).distinct()
                rows = rows.join(landed_keys, CALL_KEYS, "left_anti")
            batches[name] = replace(table_batches, parts=[*table_batches.parts, rows])
        return batches

    def release(self, names: Sequence[str], validated_calls: DataFrame) -> None:
        """Delete rows that earlier jobs quarantined for calls now revalidated and not on hold."""
        warehouse = self.warehouse
        resolved_calls = validated_calls.filter(f"NOT {IS_HELD}")

        def delete_resolved_rows(name: str) -> None:
            warehouse.recover(name)
            earlier_rows = warehouse.read_where(name, self._is_earlier)
            if not earlier_rows.join(resolved_calls, CALL_KEYS, "left_semi").isEmpty():
                current_rows = warehouse.read_where(name, ~self._is_earlier)
                retained_rows = current_rows.unionByName(
                    earlier_rows.join(resolved_calls, CALL_KEYS, "left_anti")
                )
                warehouse.merge_loads(name, self.job_no, retained_rows)

        quarantine_tables = filter(
            warehouse.exists, [*map(quarantine_of, names), *map(misfits_of, names)]
        )
        run_concurrently(
            warehouse.spark,
            [partial(delete_resolved_rows, name) for name in quarantine_tables],
        )


def _normalise_batch_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("sync_id IS NOT NULL").toDF(*map(str.lower, rows.columns))
