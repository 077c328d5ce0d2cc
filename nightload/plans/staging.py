"""Compute a job's changes to each table and write them to the staging area."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.operators.joins import split_by_bloom_filter
from nightload.operators.merges import union_by_name
from nightload.operators.refresh import RefreshResult, TableRefresh, get_rejected_rows
from nightload.operators.runs import IS_ACCEPTED, CALL_KEYS, get_run_policies
from nightload.plans.admission import AdmissionResult
from nightload.plans.holds import IS_HELD
from nightload.plans.progress import JobProgress
from nightload.plans.tables import as_misfits, misfits_of, quarantine_of
from nightload.session import run_concurrently
from nightload.sources.landing import IncompleteExtractError
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore
from nightload.sources.widening import SchemaConflictError, widen
from nightload.specs import TableSpec, sort_by_dependency


class Staging:
    """Stages a job's changes against pre-job table snapshots. Missing tables are created empty."""

    def __init__(
        self,
        warehouse: TableStore,
        admitted: AdmissionResult,
        run_tables: DataFrame,
        scratch: Scratch,
    ):
        self.warehouse = warehouse
        self.admitted = admitted
        self.scratch = scratch
        self.progress = JobProgress(warehouse)
        self.policies = scratch.save(
            get_run_policies(admitted.calls.filter(IS_ACCEPTED), run_tables)
        )
        run_concurrently(
            warehouse.spark, [partial(self._create, table) for table in admitted.tables]
        )
        self.tables = {
            t.name: t for t in admitted.tables if warehouse.location(t.name).exists()
        }
        self._stored = {name: warehouse.scan(name) for name in self.tables}
        self._settled = admitted.calls.filter(f"NOT {IS_HELD}")
        validations = {
            table.name: partial(self._screen, table) for table in admitted.tables
        }
        self._screened = dict(
            zip(validations, run_concurrently(warehouse.spark, validations.values()))
        )

    def stage(self) -> dict[str, list[str]]:
        """Stage all tables, quarantine rejected rows, and return changed partitions by table."""
        cascade_parents = {
            table.parent.name for table in self.tables.values() if table.cascade
        }
        key_changes = {}
        for table in sort_by_dependency(self.tables.values()):
            if table.name in cascade_parents:
                parent_changes = key_changes.get(table.parent and table.parent.name)
                key_changes[table.name] = self._refresh(table).turnover(
                    self.scratch, parent_changes
                )
        tasks = [
            partial(self._stage_table, table, key_changes)
            for table in self.tables.values()
        ]
        landed_tables = (
            table
            for table in self.admitted.tables
            if table.name in self.admitted.batches
        )
        tasks += [partial(self._quarantine, table) for table in landed_tables]
        return dict(zip(self.tables, run_concurrently(self.warehouse.spark, tasks)))

    def loads(self) -> DataFrame | None:
        """Return each run and ``table_name`` that loads rows, or None if no table is loadable."""
        load_dfs = [
            df.select(*CALL_KEYS).distinct().withColumn("table_name", F.lit(name))
            for name in self.tables
            for df in self._loaded(name)
        ]
        return union_by_name(load_dfs) if load_dfs else None

    def judge(self, table: TableSpec, batch: DataFrame) -> TableRefresh:
        """Build a validation-only refresh that determines which of a batch's rows to load."""
        return TableRefresh(table, batch.limit(0), batch, self.policies)

    def _create(self, table: TableSpec) -> None:
        self.warehouse.recover(table.name)
        parts = self.admitted.loadable.get(table.name)
        if parts and not self.warehouse.exists(table.name):
            initial_df = union_by_name(parts)
            self.warehouse.create(
                table.name, initial_df.limit(0), table.layout.fitted(initial_df)
            )

    def _screen(self, table: TableSpec) -> list[DataFrame]:
        """Join each loadable part to its policies and materialise the result for reuse."""
        parts = map(
            self._without_other_runs, self.admitted.loadable.get(table.name, [])
        )
        return [
            self.scratch.save(self.judge(table, part).screen(self._settled))
            for part in parts
        ]

    def _without_other_runs(self, part: DataFrame) -> DataFrame:
        """Drop nearly all rows of held or unrelated runs with a Bloom filter before any shuffle."""
        return split_by_bloom_filter(
            part, list(map(F.col, CALL_KEYS)), self._settled.select(*CALL_KEYS)
        )[0]

    def _loaded(self, name: str) -> list[DataFrame]:
        parts = self._screened.get(name, [])
        return [df.filter("_fault IS NULL").drop("_fault", "_reason") for df in parts]

    def _refresh(self, table: TableSpec) -> TableRefresh:
        stored_df = (self._stored.get(table.name) or self.warehouse.scan(table.name))()
        batch = union_by_name([stored_df.limit(0), *self._loaded(table.name)])
        resumes = self.admitted.resumes
        return TableRefresh(
            table, stored_df, batch, self.policies, resumes, screened=True
        )

    def _stage_table(
        self, table: TableSpec, key_changes: dict[str, DataFrame]
    ) -> list[str]:
        refresh = self._refresh(table)
        scan = self._stored[table.name]
        layout = self.warehouse.layout(table.name)
        parent = None
        parent_changes = None
        scan_filter = F.lit(True)
        if table.date_columns or table.period_columns:
            scan_filter = refresh.reach(layout)
        elif table.cascade:
            parent_changes = key_changes.get(table.parent.name)
        elif table.parent and self.warehouse.exists(table.parent.name):
            parent = self._refresh(table.parent)
        result = refresh.apply(self.scratch, parent, scan(scan_filter), parent_changes)
        partitions = layout.partitions_of(result.changed(layout.decided_by))
        if partitions and table.name in self.admitted.unlanded:
            # Only reachable if the table spec omits the names that runs list the table under.
            raise IncompleteExtractError(
                f"runs list {table.name}, but the landing area lacks it"
            )
        if partitions:
            output_df = self._arranged(table.name, result, partitions, scan_filter)
            self.progress.stage(f"table-{table.name}", output_df)
        return sorted(partitions)

    def _arranged(
        self,
        name: str,
        result: RefreshResult,
        partitions: set[str],
        scan_filter: Column,
    ) -> DataFrame:
        """Return the partitions' new rows. Co-located rows known to be retained aren't shuffled."""
        layout = self.warehouse.layout(name)
        scan = self._stored[name]
        compact = set()
        if result.divided and layout.split_by and not layout.clustered:
            compact = partitions & self.warehouse.compact_folders(name)
        if not compact:
            return layout.arrange(
                result.rewritten(scan(layout.in_partitions(partitions)))
            )
        parts = (
            scan(layout.in_partitions(subset))
            for subset in (compact, partitions - compact)
        )
        out_of_scope_df = scan(
            layout.in_partitions(partitions) & ~scan_filter.eqNullSafe(True)
        )
        in_place_df, to_shuffle_df = result.divided(*parts, out_of_scope_df)
        return union_by_name([layout.arrange(to_shuffle_df), layout.tag(in_place_df)])

    def _quarantine(self, table: TableSpec) -> None:
        loadable = self.admitted.loadable[table.name]
        rejected_dfs = []
        validated_by_id = dict(zip(map(id, loadable), self._screened[table.name]))
        # Skip the rules for non-loadable parts: their dates and keys may not even be readable.
        minimal_spec = TableSpec(table.name, name_column=table.name_column)
        for part in self.admitted.batches[table.name].parts:
            if id(part) in validated_by_id:
                rejected_dfs.append(get_rejected_rows(validated_by_id[id(part)]))
            else:
                rejected_dfs.append(
                    self.judge(minimal_spec, part).refused(self._settled)
                )
        for name, parts in self._by_destination(table.name, rejected_dfs).items():
            self.warehouse.put(name, self.progress.job_no, union_by_name(parts))

    def _by_destination(
        self, name: str, rejected_dfs: Sequence[DataFrame]
    ) -> dict[str, list]:
        """Route rejected rows to quarantine, or to the schema-mismatch table if types conflict."""
        reference_table = next(
            filter(self.warehouse.exists, [quarantine_of(name), name]), None
        )
        if reference_table is None:
            return (
                {misfits_of(name): list(map(as_misfits, rejected_dfs))}
                if rejected_dfs
                else {}
            )
        schema = self.warehouse.schema(reference_table)
        by_destination = {}
        for df in rejected_dfs:
            try:
                schema = widen(name, schema, df.schema)
                by_destination.setdefault(quarantine_of(name), []).append(df)
            except SchemaConflictError:
                by_destination.setdefault(misfits_of(name), []).append(as_misfits(df))
        return by_destination
