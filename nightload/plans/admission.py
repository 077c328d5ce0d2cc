"""Determine a sync's tables and merge keys, and put the runs that it can't apply on hold.

A table needs no configuration as long as its runs only overwrite it in full or append to it. A run
is held if it requests a refresh that a table's spec doesn't support, or if one of its batches is
incomplete or incompatible with the table's schema.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.operators.merges import union_by_name
from nightload.operators.runs import (
    IS_ACCEPTED,
    CALL_KEYS,
    filter_listings,
    with_policy,
)
from nightload.plans.audit import AUDIT_CALLS, AUDIT_LOG, AUDIT_SUMMARY
from nightload.plans.batches import Batches, list_replicated_tables
from nightload.plans.holds import (
    KEY_CONFLICT,
    TABLE_NAME_CONFLICT,
    NO_RANGE,
    NOT_LANDED,
    PARENT_MODE_MISMATCH,
    hold_calls,
)
from nightload.plans.inspection import (
    SchemaCheckResult,
    find_delivery_faults,
    check_schema_compatibility,
)
from nightload.plans.tables import quarantine_of
from nightload.session import run_concurrently
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore
from nightload.specs import TableSpec

# Internal tables: the markers that a stream has yet to apply, and the files the loader has read.
WAITING_RUNS = "waiting_runs"
LOADED_FILES = "loaded_files"


@dataclass(frozen=True)
class AdmissionResult:
    """The calls, tables and batches for a job to process.

    Attributes:
        calls: The job's calls with their ``outcome``.
        tables: The table specs, updated with the keys that runs declare.
        more: Whether any runs were deferred to the next job.
        batches: The batches of each table that has any.
        loadable: The batch parts that accepted runs load from, by table.
        unlanded: The stored tables with no landed batches, which are required if a run lists them.
        released: The tables whose quarantined batches are revalidated.
        resumes: Whether the runs may already be partially loaded.
    """

    calls: DataFrame
    tables: list[TableSpec]
    more: bool = False
    batches: Mapping[str, Batches] = field(default_factory=dict)
    loadable: Mapping[str, list[DataFrame]] = field(default_factory=dict)
    unlanded: Collection[str] = ()
    released: Sequence[str] = ()
    resumes: bool = False


class AdmissionController:
    """Discovers the landed and stored tables to sync, configured or not, and admits their runs.

    Only tables with both a ``service_id`` and a ``sync_id`` are considered. Runs also list views
    and tables that are neither landed nor stored; those are skipped.
    """

    def __init__(
        self,
        batches: Mapping[str, Batches] | None,
        warehouse: TableStore,
        table_specs: Sequence[TableSpec],
    ):
        """``batches`` holds the landed batches by table, or is None for a purge-only job."""
        self.warehouse = warehouse
        self.batches = batches or {}
        configured = {table.name for table in table_specs}
        existing = set(warehouse.names())
        unconfigured = existing - configured
        landed = set(self.batches) - configured
        writable = (
            n for n in unconfigured if warehouse.exists(n) and not is_the_syncs_own(n)
        )
        replicated = set(list_replicated_tables(warehouse, writable))
        self.taken = landed & (unconfigured - replicated) | set(
            filter(is_the_syncs_own, landed)
        )
        self.unlanded = (
            set()
            if batches is None
            else (replicated | configured & existing) - set(batches)
        )
        discovered = sorted(replicated if batches is None else landed - self.taken)
        self.tables = [*table_specs, *map(TableSpec, discovered)]
        self.offered = [
            table for table in self.tables if table.name in {*existing, *self.batches}
        ]

    def admit(
        self,
        calls: DataFrame,
        run_tables: DataFrame,
        prior_holds: DataFrame | None,
        scratch: Scratch,
    ) -> AdmissionResult:
        """Validate the accepted calls' listings and batches, and apply any ``prior_holds``."""
        faults, listings = [] if prior_holds is None else [prior_holds], None
        if self._lists_matter or "primary_key" in run_tables.columns:
            names = [n for table in self.tables for n in table.listed_names]
            relevant_listings = filter_listings(
                run_tables, [*names, *self.taken, *self.unlanded]
            )
            listings = scratch.save(
                _get_first_listings(calls.filter(IS_ACCEPTED), relevant_listings)
            )
            faults.append(listings.select(*CALL_KEYS, self._fault().alias("fault")))
            faults += [
                _find_cascade_faults(table, listings)
                for table in self.offered
                if table.cascade
            ]
        delivery_faults = [
            find_delivery_faults(table.name, batches, runs).filter("fault IS NOT NULL")
            for table, batches, runs in self._landed(calls, run_tables)
            if batches.folders is not None
        ]
        # Materialize each check separately, so that no task holds the joins of all tables at once.
        faults += run_concurrently(
            scratch.spark, [partial(scratch.save, df) for df in delivery_faults]
        )
        # A held run's column types can no longer conflict, so recheck the remaining runs' schemas.
        while True:
            if faults:
                calls = scratch.save(hold_calls(calls, union_by_name(faults)))
            schema_checks = self._fit(calls, run_tables)
            faults = [df for check in schema_checks.values() for df in check.faults]
            if not faults or union_by_name(faults).isEmpty():
                break

        result = AdmissionResult(calls, self.tables)
        if "primary_key" in run_tables.columns:
            keyless_tables = {table.name for table in self.tables if not table.key}
            listings = listings.filter(F.col("table_name").isin(keyless_tables))
            accepted_listings = listings.join(calls.filter(IS_ACCEPTED), CALL_KEYS)
            result = _admit_by_declared_keys(calls, accepted_listings, self.tables)
        loadable = {name: check.parts for name, check in schema_checks.items()}
        return replace(
            result, batches=self.batches, loadable=loadable, unlanded=self.unlanded
        )

    @property
    def _lists_matter(self) -> bool:
        """Whether a run's table listings could cause it to be held."""
        restricts_mode = (
            table.cascade or not table.can_replace_part for table in self.offered
        )
        return bool(self.taken or self.unlanded or any(restricts_mode))

    def _landed(
        self, calls: DataFrame, run_tables: DataFrame
    ) -> list[tuple[TableSpec, Batches, DataFrame]]:
        """Return each landed table with its batches and the accepted runs that list it."""
        accepted = calls.filter(IS_ACCEPTED).select(*CALL_KEYS)
        landed = []
        for table in (table for table in self.tables if table.name in self.batches):
            matching_runs = accepted.join(
                filter_listings(run_tables, table.listed_names), "sync_id", "semi"
            )
            matches_all_runs = table.name_column and not table.listed_as
            landed.append(
                (
                    table,
                    self.batches[table.name],
                    accepted if matches_all_runs else matching_runs,
                )
            )
        return landed

    def _fit(
        self, calls: DataFrame, run_tables: DataFrame
    ) -> dict[str, SchemaCheckResult]:
        return {
            table.name: check_schema_compatibility(
                table, batches.parts, runs, self.warehouse
            )
            for table, batches, runs in self._landed(calls, run_tables)
        }

    def _fault(self) -> Column:
        name, key = F.col("table_name"), F.col("key")
        aliases = (
            n for t in self.tables if t.name in self.unlanded for n in t.listed_names
        )
        no_partial_refresh = [
            n for t in self.offered if not t.can_replace_part for n in t.listed_names
        ]
        fault = (
            F.when(name.isin(self.taken), TABLE_NAME_CONFLICT)
            .when(name.isin(self.unlanded.union(aliases)), NOT_LANDED)
            .when(
                name.isin(no_partial_refresh) & ~F.col("mode").isin("full", "none"),
                NO_RANGE,
            )
        )
        for table in (table for table in self.tables if table.key):
            key_differs = (F.size(key) > 0) & (key != F.lit(sorted(table.key)))
            fault = fault.when((name == table.name) & key_differs, KEY_CONFLICT)
        return F.concat(fault, name)


def is_the_syncs_own(name: str) -> bool:
    internal_tables = AUDIT_LOG, AUDIT_CALLS, AUDIT_SUMMARY, WAITING_RUNS, LOADED_FILES
    return name in internal_tables or name.endswith(quarantine_of(""))


def _find_cascade_faults(child: TableSpec, listings: DataFrame) -> DataFrame:
    """Find the runs that would orphan child rows, or purge child rows without reloading them."""

    def get_policy(table: TableSpec) -> Column:
        return F.max(
            F.when(F.col("table_name") == table.name, F.struct("mode", "days"))
        )

    return (
        listings.groupBy(*CALL_KEYS)
        .agg(get_policy(child).alias("own"), get_policy(child.parent).alias("parents"))
        .filter("NOT (own <=> parents OR own.mode <=> 'full')")
        .select(*CALL_KEYS, F.lit(PARENT_MODE_MISMATCH + child.name).alias("fault"))
    )


def _get_first_listings(runs: DataFrame, run_tables: DataFrame) -> DataFrame:
    """Return the first listing per run and table, with its ``mode`` and sorted ``key``, if any."""
    declared_key = "primary_key" if "primary_key" in run_tables.columns else "NULL"
    key_columns = f"transform(coalesce({declared_key}, array('service_id')), column -> lower(column))"
    key = f"array_sort(array_except({key_columns}, array('service_id')))"
    return with_policy(
        run_tables.join(runs.select(*CALL_KEYS), "sync_id")
        .groupBy(*CALL_KEYS, "table_name")
        .agg(
            F.expr(
                f"min_by(struct(comment1, comment2, {key} AS key), row_id) AS listing"
            )
        )
        .select(*CALL_KEYS, "table_name", "listing.*")
    )


def _admit_by_declared_keys(
    calls: DataFrame, listings: DataFrame, tables: list[TableSpec]
) -> AdmissionResult:
    """Assign each table the merge key, possibly empty, that its oldest run declares.

    A job merges a table on a single key. A run that declares a different key is deferred to the
    next job, along with its service's later runs. The oldest run overall is never deferred, so
    every job makes progress.
    """
    key_summary = listings.groupBy("table_name").agg(
        F.expr("min_by(key, sync_id) AS oldest_key"),
        F.expr("min(key) < max(key) AS varies"),
    )
    summary_rows = key_summary.collect()
    keys_by_table = {row.table_name: tuple(row.oldest_key) for row in summary_rows}
    tables = [
        replace(table, key=keys_by_table.get(table.name, table.key)) for table in tables
    ]
    if not any(row.varies for row in summary_rows):
        return AdmissionResult(calls, tables)
    first_deferred_runs = (
        listings.join(key_summary, "table_name")
        .filter("key <> oldest_key")
        .groupBy("service_id")
        .agg(F.min("sync_id").alias("waits_from"))
    )
    is_ready = "coalesce(sync_id < waits_from, true)"
    ready_calls = calls.join(first_deferred_runs, "service_id", "left").filter(is_ready)
    return AdmissionResult(ready_calls.drop("waits_from"), tables, more=True)
