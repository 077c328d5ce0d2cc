"""The sync job: validate, purge, load and finalise the pending runs of every service.

Parquet has no multi-table transactions, so a job runs as a sequence of idempotent steps:

1. Stage: validate calls and batches, and write each table's new partitions to the staging area.
   Nothing is published yet, so child tables are evaluated against their parents' pre-job state.
2. Publish: swap in each table's staged partitions, applying the purge and load together.
3. Finalise: record the loads, advance the services' state, refresh their named dates and reports,
   and write the audit log.

Completed steps write marker files to the warehouse, and an interrupted job is resumed before a new
one starts. During step 2, readers may see some tables updated before others.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.operators.file_loads import standard_file_name
from nightload.operators.merges import union_by_name
from nightload.operators.runs import (
    IS_ACCEPTED,
    CALL_KEYS,
    MISMATCH,
    NO_LOCAL_DATE,
    IS_NOT_APPLIED,
    advance_state,
    with_run_date,
    validate_calls,
)
from nightload.plans.admission import AdmissionController, AdmissionResult
from nightload.plans.audit import (
    POST_LOAD,
    PRE_LOAD,
    append_audit,
    build_audit_entries,
    read_run_messages,
    read_open_messages,
    refusals,
    update_audit_summaries,
    get_unprocessed_calls,
    with_logged_state,
)
from nightload.plans.batches import LandedBatches, QuarantinedBatches
from nightload.plans.holds import HELD_PREFIX, IS_HELD
from nightload.plans.progress import FINISHED, STAGED, JobProgress
from nightload.plans.report_hooks import Report, rebuild_reports
from nightload.plans.reporting_dates import LOAD_HISTORY, refresh_named_periods
from nightload.plans.seals import hold_broken_seals
from nightload.plans.staging import Staging
from nightload.session import run_concurrently, configure
from nightload.sources.landing import RUN_REGISTRY, RUN_TABLE_LIST, require_complete
from nightload.sources.layouts import Layout
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore
from nightload.specs import BY_SERVICE, TableSpec


class SyncJob:
    """Syncs a warehouse from a landing area.

    Args:
        landing: Contains ``sync_runs``, ``run_tables`` and each table's batches.
        warehouse: Contains ``services``, ``stores`` and the replicated tables. The load history and
            named periods created by setup are also updated, if present.
        tables: Specs for the tables that need configuration. All other landed tables sync too.
        reports: Reports to rebuild, in order, for the synced services after their state advances.
        phases: Both phases for a full sync. To wrap a custom loader, run them separately: pre-load
            purges without loading, and post-load only finalises.
        report_layout: The partition layout of report tables.
    """

    def __init__(
        self,
        landing: TableStore,
        warehouse: TableStore,
        tables: Sequence[TableSpec] = (),
        reports: Mapping[str, Report] | None = None,
        phases: Sequence[str] = (PRE_LOAD, POST_LOAD),
        report_layout: Layout = BY_SERVICE,
    ):
        self.spark = configure(warehouse.spark)
        self.landing = landing
        self.warehouse = warehouse
        self.tables = list(tables)
        self.reports = reports or {}
        self.phases = list(phases)
        self.report_layout = report_layout
        self._loads = self.phases == [PRE_LOAD, POST_LOAD]

    def run(
        self, calls: DataFrame | None = None, registry: DataFrame | None = None
    ) -> None:
        """Resume any interrupted job, then process new runs.

        Args:
            calls: The service and run ids to process. Defaults to all pending runs and batches.
            registry: Runs to validate against instead of the landing area's ``sync_runs``.
        """
        if JobProgress(self.warehouse).has(STAGED):
            self.finish()
        has_more = True
        while has_more and self.stage(calls, registry):
            has_more = JobProgress(self.warehouse).details("plan")["more"]
            self.finish()

    def stage(
        self, calls: DataFrame | None = None, registry: DataFrame | None = None
    ) -> bool:
        """Compute and stage all changes without publishing them. Return whether there are any."""
        progress = JobProgress(self.warehouse)
        if progress.has(STAGED):
            raise RuntimeError("the warehouse has an unfinished job; finish it first")
        require_complete(self.landing)
        with Scratch(self.spark) as scratch:
            admitted = self._admit(calls, registry, scratch)
            admitted = replace(admitted, calls=progress.stage("calls", admitted.calls))
            # The first job runs even without calls, to create the tables, reports and audit log.
            if progress.job_no > 1 and admitted.calls.isEmpty():
                return False
            tasks = [
                partial(self._stage_tables, admitted, scratch),
                partial(self._stage_state, admitted.calls, progress),
            ]
            plan, _ = run_concurrently(self.spark, tasks)
        plan |= {
            "phases": self.phases,
            "released": admitted.released,
            "more": admitted.more,
        }
        progress.mark("plan", plan)
        progress.mark(STAGED)
        return True

    def publish(self, table_names: Iterable[str]) -> None:
        """Swap in the staged partitions of the given tables, skipping those already published."""
        progress = JobProgress(self.warehouse)
        partitions = progress.details("plan")["folders"]

        def publish_table(name: str) -> None:
            staged = progress.staged_in_pieces(f"table-{name}")
            self.warehouse.replace(
                name, staged, partitions=partitions[name], arranged=True
            )
            progress.mark(f"published-{name}")
            # Split only after publishing, since the staged rows are tagged with the old ranges.
            self.warehouse.split_ranges(name, partitions[name])

        pending_tables = (
            n
            for n in table_names
            if partitions[n] and not progress.has(f"published-{n}")
        )
        run_concurrently(
            self.spark, [partial(publish_table, name) for name in pending_tables]
        )

    def finish(self) -> None:
        """Publish the remaining staged tables, then finalise the job."""
        warehouse = self.warehouse
        progress = JobProgress(self.warehouse)
        plan = progress.details("plan")
        if plan["phases"] != self.phases:
            raise RuntimeError(
                f"the warehouse has an unfinished job of phases {plan['phases']}"
            )
        calls = progress.staged("calls")
        audit_entries = []
        self.publish(plan["folders"])
        if PRE_LOAD in self.phases:
            QuarantinedBatches(warehouse, progress.job_no).release(
                plan["released"], calls
            )
            audit_entries.append(build_audit_entries(calls, PRE_LOAD))
            calls = calls.filter(IS_ACCEPTED)
        for name in plan["records"]:
            warehouse.put(name, progress.job_no, progress.staged(f"records-{name}"))
        if POST_LOAD in self.phases:
            warehouse.replace("services", progress.staged("state"))
            refresh_named_periods(warehouse, warehouse.read("services"))
            rebuild_reports(
                warehouse, calls.filter(IS_ACCEPTED), self.reports, self.report_layout
            )
            audit_entries.append(build_audit_entries(calls, POST_LOAD))
        if audit_entries:
            append_audit(warehouse, union_by_name(audit_entries))
        progress.mark(FINISHED)

    def _dated_runs(self, registry: DataFrame | None) -> DataFrame:
        registry = self.landing.read(RUN_REGISTRY) if registry is None else registry
        return with_run_date(
            registry, self.warehouse.read("services"), self.warehouse.read("stores")
        )

    def _admit(
        self, calls: DataFrame | None, registry: DataFrame | None, scratch: Scratch
    ) -> AdmissionResult:
        """Return the calls with their outcomes, excluding those processed by earlier jobs."""
        warehouse = self.warehouse
        runs = self._dated_runs(registry)
        has_log = update_audit_summaries(warehouse)
        landed = LandedBatches(self.landing) if self._loads else None
        if calls is None:
            pending_runs = runs.filter(f"service_id IS NOT NULL AND {IS_NOT_APPLIED}")
            new_batches = (
                landed.unseen(pending_runs, warehouse, scratch) if landed else []
            )
            calls = union_by_name(
                df.select(*CALL_KEYS) for df in [pending_runs, *new_batches]
            )
        if has_log:
            runs = with_logged_state(runs, warehouse)
        validated = validate_calls(calls.select(*CALL_KEYS).distinct(), runs)
        held_runs = None
        if has_log:
            validated = scratch.save(validated)
            rejected = refusals(read_open_messages(warehouse))
            audit_log = read_run_messages(warehouse, validated)
            held_runs = _get_still_held_runs(rejected, runs).join(
                validated, CALL_KEYS, "left_anti"
            )
            validated = get_unprocessed_calls(validated, audit_log, self.phases)
        if not self._loads:
            validated = hold_broken_seals(validated, self.landing, scratch)
        if PRE_LOAD not in self.phases:
            return AdmissionResult(validated, [])

        batches = landed.read(validated, scratch) if landed else None
        released = []
        if (
            landed
            and has_log
            and self._any_quarantined(validated.join(rejected, CALL_KEYS, "left_semi"))
        ):
            quarantined = QuarantinedBatches(warehouse, JobProgress(warehouse).job_no)
            released = self._recoverable(quarantined.tables(), landed.tables)
            batches = quarantined.complete(batches, released)
        controller = AdmissionController(batches, warehouse, self.tables)
        admitted = controller.admit(
            validated, self.landing.read(RUN_TABLE_LIST), held_runs, scratch
        )
        calls = (
            get_unprocessed_calls(admitted.calls, audit_log, self.phases)
            if has_log
            else admitted.calls
        )
        return replace(admitted, calls=calls, released=released)

    def _any_quarantined(self, calls: DataFrame) -> bool:
        """Return whether any open call may have quarantined rows. Holds don't quarantine rows."""
        non_hold_messages = read_open_messages(self.warehouse).filter(
            ~F.col("message").startswith(HELD_PREFIX)
        )
        return not calls.join(non_hold_messages, CALL_KEYS, "left_semi").isEmpty()

    def _recoverable(
        self, quarantined: Sequence[str], landed: Sequence[str]
    ) -> list[str]:
        """Return the tables that fall back to quarantine for batches gone from the landing area."""
        return sorted(set(quarantined).intersection(landed))

    def _stage_state(self, validated_calls: DataFrame, progress: JobProgress) -> None:
        if POST_LOAD in self.phases:
            services = self.warehouse.read("services")
            progress.stage(
                "state", advance_state(services, validated_calls.filter(IS_ACCEPTED))
            )

    def _stage_tables(self, admitted: AdmissionResult, scratch: Scratch) -> dict:
        """Stage tables and return changed partitions (``folders``) and ``records`` table names."""
        if not admitted.tables:
            return {"folders": {}, "records": []}
        staging = Staging(
            self.warehouse, admitted, self.landing.read(RUN_TABLE_LIST), scratch
        )
        records = self._records(staging)
        record_tasks = [
            partial(staging.progress.stage, f"records-{n}", records[n]) for n in records
        ]
        partitions, *_ = run_concurrently(self.spark, [staging.stage, *record_tasks])
        return {"folders": partitions, "records": list(records)}

    def _records(self, staging: Staging) -> dict[str, DataFrame]:
        """Return the rows to append to other tables after publishing, keyed by table name.

        The load history gets one row per run and table that loads data, with the run's timestamp.
        """
        loads = staging.loads() if self.warehouse.exists(LOAD_HISTORY) else None
        if loads is None:
            return {}
        history = loads.join(staging.admitted.calls, CALL_KEYS).select(
            standard_file_name().alias("file_name"),
            F.col("synced_at_utc").alias("loaded_at"),
            F.expr("bigint(NULL) AS bytes_loaded"),
        )
        return {LOAD_HISTORY: history}


class RecoveryJob(SyncJob):
    """Reprocesses rejected runs, even if their tables are no longer in the landing area."""

    def _recoverable(
        self, quarantined: Sequence[str], landed: Sequence[str]
    ) -> list[str]:
        return list(quarantined)


def _get_still_held_runs(rejected: DataFrame, dated_runs: DataFrame) -> DataFrame:
    """Return runs last logged as held, with their ``fault``, unless sync state has passed them."""
    sync_state = dated_runs.select("service_id", "last_sync_id").distinct()
    held_runs = (
        rejected.filter(IS_HELD).join(sync_state, "service_id").filter(IS_NOT_APPLIED)
    )
    return held_runs.selectExpr(*CALL_KEYS, "outcome AS fault")


def run_sync(
    landing: TableStore,
    warehouse: TableStore,
    tables: Sequence[TableSpec] = (),
    reports: Mapping[str, Report] | None = None,
) -> None:
    """Apply every pending run in the landing area to the warehouse. Safe to rerun."""
    SyncJob(landing, warehouse, tables, reports).run()


def recover_rejected_runs(
    landing: TableStore,
    warehouse: TableStore,
    tables: Sequence[TableSpec] = (),
    reports: Mapping[str, Report] | None = None,
) -> None:
    """Apply only the rejected runs that have since been registered or given a time zone.

    Batches no longer in the landing area are read from quarantine. Loaded rows are removed from
    quarantine, and rows that are still rejected have their reason updated.
    """
    job = RecoveryJob(landing, warehouse, tables, reports)
    if JobProgress(warehouse).has(STAGED):
        job.finish()
    if update_audit_summaries(warehouse):
        rejected = refusals(read_open_messages(warehouse))
        with Scratch(warehouse.spark) as scratch:
            job.run(
                scratch.save(
                    rejected.filter(F.col("outcome").isin(MISMATCH, NO_LOCAL_DATE))
                )
            )


def pre_load(
    landing: TableStore,
    warehouse: TableStore,
    tables: Sequence[TableSpec],
    calls: DataFrame,
) -> None:
    """Purge the rows that the given runs are about to reload, and log every call's outcome."""
    SyncJob(landing, warehouse, tables, phases=[PRE_LOAD]).run(calls)


def post_load(
    landing: TableStore,
    warehouse: TableStore,
    calls: DataFrame,
    reports: Mapping[str, Report] | None = None,
) -> None:
    """Mark the given runs as loaded, rebuild reports, and log every call's outcome."""
    SyncJob(landing, warehouse, reports=reports, phases=[POST_LOAD]).run(calls)
