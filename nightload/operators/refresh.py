"""Apply any number of runs, across any number of services, to a table in one pass.

Applying runs sequentially would rewrite the table once per run. That is unnecessary, because a row
is in the final table exactly when no run after the one that delivered it deletes it. The runs are
therefore aggregated to the latest one that purges each day, period, range or parent key of a
service, and every row is compared with that run through an equi-join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.functions.policies import in_window, since_last_month, since_last_year
from nightload.operators.joins import null_safe_join, split_by_bloom_filter
from nightload.operators.merges import max_row_per_key, has_null, union_by_name, upsert
from nightload.operators.parents import find_key_changes, find_parent_keys_in_window
from nightload.operators.runs import CALL_KEYS, OK
from nightload.operators.slices import BEFORE_ALL_RUNS, resolve_slice_purges
from nightload.session import run_concurrently
from nightload.sources.layouts import Layout
from nightload.sources.scratch import Scratch
from nightload.specs import TableSpec

# Reasons for rejecting a row of an accepted run.
NOT_LISTED = "table not listed by the run"
OUTSIDE_RANGE = "outside the refreshed range"
NULL_KEY = "null key"

# Sentinel below every day or year number, used for undated rows and the start of a full refresh.
UNBOUNDED = -(2**63)


@dataclass(frozen=True)
class RefreshResult:
    """The result of applying runs to a table.

    Attributes:
        stored: The table's rows before the refresh.
        changes: Yields DataFrames that locate the deleted and inserted rows, from the coarsest and
            cheapest granularity down to the rows themselves.
        rewritten: Takes the stored rows of all changed partitions and returns their new rows.
        divided: An optional variant of ``rewritten`` that minimizes shuffling for large tables. It
            takes the stored rows in two parts and, if only some were ``in_reach``, also the subset
            that was not. It returns the new rows in two parts: rows of the first input that are
            still in their original order, and all other rows.
    """

    stored: DataFrame
    changes: Callable[[], Iterator[DataFrame]]
    rewritten: Callable[[DataFrame], DataFrame]
    divided: Callable[..., tuple[DataFrame, DataFrame]] | None = None

    @property
    def rows(self) -> DataFrame:
        return self.rewritten(self.stored)

    def changed(self, columns: Sequence[str]) -> DataFrame:
        """Return a superset of the ``columns`` values of all deleted and inserted rows."""
        return next(df for df in self.changes() if set(columns) <= set(df.columns))


class TableRefresh:
    """Applies runs to one table, given its stored rows and landed batches.

    ``policies`` has one row per run and listed table, as returned by ``get_run_policies``. Set
    ``resumes`` when resuming partially loaded runs, so that no run purges rows it loaded itself.
    Set ``screened`` when the batch contains only rows that passed validation in ``screen``.
    """

    def __init__(
        self,
        table: TableSpec,
        stored: DataFrame,
        batch: DataFrame,
        policies: DataFrame,
        resumes: bool = False,
        screened: bool = False,
    ):
        self.table = table
        self.resumes = resumes
        self.screened = screened
        self.stored = _mark_as_stored(stored)
        self.batch = batch
        if table.name_column:
            table_policies = policies.withColumnRenamed("table_name", table.name_column)
        else:
            table_policies = policies.filter(F.col("table_name") == table.name)
        self.policies = table_policies.selectExpr(
            *table.scope,
            "sync_id",
            "mode AS _mode",
            "run_date AS _as_of",
            "days AS _days",
        )

    def refused(self, calls: DataFrame) -> DataFrame:
        """Return the rejected batch rows of the validated ``calls``, with their ``reason``."""
        return get_rejected_rows(
            _with_rejection_reason(self._with_fault(self.batch), calls)
        )

    def screen(self, calls: DataFrame) -> DataFrame:
        """Validate the batch rows, setting ``_fault`` on those that won't be loaded.

        Invalid rows of the validated ``calls`` also get a quarantine ``_reason`` in the same
        shuffle. Each distinct validation key is checked once, and rows known to be valid skip the
        shuffle.
        """
        key = self._judged_by
        validated_keys = self._with_fault(self.batch.select(*key).distinct())
        maybe_invalid, valid = split_by_bloom_filter(
            self.batch, key, validated_keys.filter("_fault IS NOT NULL").drop("_fault")
        )
        return union_by_name(
            [_with_rejection_reason(self._with_fault(maybe_invalid), calls), valid]
        )

    def loads(self, *columns: str) -> DataFrame:
        """Return the runs that load at least one row, with those rows' distinct ``columns``."""
        return self._admitted.select(*CALL_KEYS, *columns).distinct()

    def turnover(
        self, scratch: Scratch, parent_key_changes: DataFrame | None = None
    ) -> DataFrame:
        """Return each key with every run that deletes or delivers a row for it, for cascading.

        ``parent_key_changes`` is the result of ``turnover`` for this table's own parent.
        """
        purged_parents = (
            self._cleared_parents(parent_key_changes) if self.table.parent else None
        )
        return find_key_changes(
            self.table, self._versions, self.policies, purged_parents, scratch
        )

    def reach(self, layout: Layout) -> Column:
        """Build a predicate that prunes the partitions that no run can purge.

        These are the partitions of other services' buckets, and those older than every refresh
        range in their own bucket. The predicate also bounds ``service_id`` to the services that
        have runs, so sorted files of other services are skipped using their min/max statistics.
        Collects one row per bucket to the driver.
        """
        partition_expr, start_expr = UNBOUNDED, UNBOUNDED
        column, *_ = self._range_columns or [None]
        if column in layout.own_columns and self.table.date_columns == (column,):
            partition_expr = f"unix_date(`{column}`)"
            start_expr = "unix_date(_as_of) - _days"
        elif column in layout.own_columns and self.table.period_columns:
            partition_expr = f"`{column}`"
            start_expr = "if(_mode IN ('year', 'month'), year(_as_of) - 1, NULL)"
        bucket = layout.service_column
        bucket_bounds = (
            (layout.tag(self.policies, bucket) if bucket else self.policies)
            .groupBy(F.expr(f"string({bucket or 0})"))
            .agg(
                F.expr(
                    f"bigint(min(if(_mode = 'full', {UNBOUNDED}, {start_expr}))) AS start"
                ),
                F.expr("array(min(service_id), max(service_id)) AS services"),
            )
            .filter("start IS NOT NULL")
            .collect()
        )
        if not bucket_bounds:
            return F.lit(False)
        map_entries = ", ".join(
            f"'{bucket_id}', {start}L" for bucket_id, start, _ in bucket_bounds
        )
        bucket_start = f"try_element_at(map({map_entries}), string({bucket or 0}))"
        service_ids = [
            service_id for row in bucket_bounds for service_id in row.services
        ]
        is_recent = F.expr(f"coalesce({partition_expr}, {UNBOUNDED}) >= {bucket_start}")
        return is_recent & F.col("service_id").between(
            min(service_ids), max(service_ids)
        )

    def apply(
        self,
        scratch: Scratch,
        parent: "TableRefresh | None" = None,
        in_reach: DataFrame | None = None,
        parent_key_changes: DataFrame | None = None,
    ) -> RefreshResult:
        """Apply the purges and loads of every run.

        Args:
            parent: For a non-cascading child table, its parent before the runs are applied.
            in_reach: The stored rows that match ``reach``, to avoid scanning the others.
            parent_key_changes: For a cascading child table, the result of its parent's
                ``turnover``.
        """
        table, slices, ranges, purges = self.table, None, None, []
        origin_expr = "greatest(_run, sync_id)" if self.resumes else "_run"
        purgeable = self.stored if in_reach is None else _mark_as_stored(in_reach)
        if self._slice:
            rows = union_by_name([purgeable, self._admitted]).withColumn(
                "_origin", F.expr(origin_expr)
            )
            slice_purges = scratch.save(
                resolve_slice_purges(table, rows, self.policies)
            )
            slices = slice_purges.filter("_touched").drop("_origin", "_touched")
        elif self._range_columns:
            ranges = scratch.save(self._ranges)
        else:
            purges = [
                _latest_sync_id_per_group(
                    self.policies.filter("_mode = 'full'"), table.scope
                )
            ]
            if table.parent:
                parent_keys = (
                    self._parents_in_window(parent, scratch)
                    if parent
                    else parent_key_changes
                )
                foreign_key = [*table.scope, *table.foreign_key]
                purges.append(
                    _latest_sync_id_per_group(
                        self._cleared_parents(parent_keys), foreign_key
                    )
                )
            purges = run_concurrently(
                scratch.spark, [partial(scratch.save, df) for df in purges]
            )

        def with_purges(rows: DataFrame) -> DataFrame:
            rows = rows.withColumn("_purged_by", F.lit(BEFORE_ALL_RUNS))
            if slices is not None:
                rows = self._with_range_purges(
                    rows, slices.filter("sync_id IS NOT NULL")
                )
            if ranges is not None:
                rows = self._with_listed_purges(rows, ranges)
            for purge in purges:
                rows = _with_purged_by(rows, purge, purge.columns[:-1])
            return rows

        def merge_and_mark_purges(stored: DataFrame) -> DataFrame:
            if table.key:
                key = [*table.scope, *table.key]
                order_by = ["sync_id", *table.newest_by]
                return with_purges(upsert(stored, self._admitted, key, order_by))
            return with_purges(union_by_name([stored, self._admitted]))

        def drop_purged(merged: DataFrame) -> DataFrame:
            return merged.filter(f"{origin_expr} >= _purged_by").select(*columns)

        def iter_changes() -> Iterator[DataFrame]:
            if ranges is not None:
                deleted = [with_purges(purgeable).filter("_run < _purged_by")]
                yield union_by_name(
                    df.select(*table.scope) for df in [*deleted, self._admitted]
                )
            elif slices is None:
                yield union_by_name(
                    df.select(*table.scope) for df in [*purges, self._admitted]
                )
                # When there are no purges, the semi-join skips reading the stored files.
                deleted = [
                    null_safe_join(purgeable, p, p.columns[:-1], "left_semi")
                    for p in purges
                ]
            else:
                yield slices.select(*table.scope)
                yield slices.drop("sync_id").toDF(*table.scope, *self._range_columns)
                deleted = [with_purges(purgeable).filter("_run < _purged_by")]
            if table.key:
                key = [*table.scope, *table.key]
                yield union_by_name(
                    df.select(*key) for df in [*deleted, self._admitted]
                )
                deleted.append(
                    self.stored.join(self._admitted.select(*key), key, "left_semi")
                )
            yield union_by_name([*deleted, self._admitted]).select(*columns)

        def rewrite(stored: DataFrame) -> DataFrame:
            return drop_purged(merge_and_mark_purges(_mark_as_stored(stored)))

        def rewrite_low_shuffle(
            ordered: DataFrame, others: DataFrame, unpurgeable: DataFrame | None = None
        ) -> tuple[DataFrame, DataFrame]:
            # Rows with the same slice and origin run are retained or purged together. One Bloom
            # filter finds rows that are definitely retained, a second finds those definitely
            # purged, and only the remainder needs a join.
            parts = _mark_as_stored(ordered), union_by_name(
                [_mark_as_stored(others), self._admitted]
            )
            key = [*self._slice, F.expr(origin_expr)]
            key_names = [f"_key{i}" for i in range(len(key))]
            is_purged = F.expr("coalesce(_origin < sync_id, false)")
            purged_keys, retained_keys = (
                slice_purges.filter(condition)
                .drop("sync_id", "_touched")
                .toDF(*key_names)
                for condition in (is_purged, ~is_purged)
            )
            if unpurgeable is not None:
                retained_keys = retained_keys.union(
                    _mark_as_stored(unpurgeable).select(*key)
                )
            false_positives = scratch.save(
                split_by_bloom_filter(
                    retained_keys, list(map(F.col, key_names)), purged_keys
                )[0].distinct()
            )
            maybe_purged, (retained_ordered, retained_others) = zip(
                *(split_by_bloom_filter(part, key, purged_keys) for part in parts)
            )
            ambiguous = split_by_bloom_filter(
                union_by_name(maybe_purged), key, false_positives
            )[0].withColumns(dict(zip(key_names, key)))
            false_positive_rows = null_safe_join(
                ambiguous, false_positives, key_names, "left_semi"
            ).select(*columns)
            return retained_ordered.drop("_run"), union_by_name(
                [false_positive_rows, retained_others.drop("_run")]
            )

        columns = union_by_name([self.stored, self._admitted]).drop("_run").columns
        return RefreshResult(
            self.stored,
            iter_changes,
            rewrite,
            rewrite_low_shuffle if self._slice else None,
        )

    @property
    def _range_columns(self) -> tuple[str, ...]:
        return self.table.date_columns or self.table.period_columns

    @property
    def _slice(self) -> list[Column]:
        """The slice key: a row's service and its day or period.

        Empty unless that key and the row's run alone determine whether the row is retained.
        """
        table = self.table
        if table.key or len(table.date_columns) > 1 or not self._range_columns:
            return []
        days = (F.to_date(name).alias(name) for name in table.date_columns)
        return [*map(F.col, table.scope), *days, *map(F.col, table.period_columns)]

    @property
    def _judged_by(self) -> list[Column]:
        """The columns that determine a batch row's validity. For a key, only nullness matters."""
        table = self.table
        if table.key:
            exprs = [F.when(~has_null([name]), True).alias(name) for name in table.key]
        else:
            exprs = [F.to_date(name).alias(name) for name in table.date_columns]
            exprs += map(F.col, table.period_columns)
        by_name = dict(zip(table.key or self._range_columns, exprs))
        return list(
            (
                by_name | {name: F.col(name) for name in [*table.scope, "sync_id"]}
            ).values()
        )

    def _with_fault(self, rows: DataFrame) -> DataFrame:
        joined = rows.join(self.policies, [*self.table.scope, "sync_id"], "left")
        fault = F.when(F.isnull("_mode"), NOT_LISTED).otherwise(self._row_fault)
        return joined.select(*rows.columns, fault.alias("_fault"))

    @cached_property
    def _admitted(self) -> DataFrame:
        """The valid batch rows to load, each with the ``_run`` that delivers it."""
        if self.screened:
            return self.batch.withColumn("_run", F.col("sync_id"))
        joined = self.batch.join(self.policies, [*self.table.scope, "sync_id"])
        valid = joined.filter(self._row_fault.isNull())
        return valid.select(*self.batch.columns, F.expr("sync_id AS _run"))

    @cached_property
    def _row_fault(self) -> Column:
        """The rejection reason for a row of a listed table, or null if the row is valid.

        Without a key, loading a row outside the purged range could duplicate a stored row.
        """
        if self.table.key:
            return F.when(has_null(self.table.key), NULL_KEY)
        return F.when(~self._covers(self.table.date_columns), OUTSIDE_RANGE)

    def _covers(
        self, date_columns: Sequence[str], get_field: Callable[[str], Column] = F.col
    ) -> Column:
        """Test whether a row is in a policy's range; null if it defines none for this table."""
        table = self.table
        mode = get_field("_mode")
        as_of = get_field("_as_of")
        in_range = F.when(mode == "full", True)
        if table.date_columns:
            in_range = in_range.when(
                mode == "window", in_window(date_columns, as_of, get_field("_days"))
            )
        if table.period_columns:
            year, month = map(F.col, table.period_columns)
            in_range = in_range.when(mode == "year", since_last_year(year, as_of)).when(
                mode == "month", since_last_month(year, month, as_of, table.wrap_year)
            )
        return in_range

    @property
    def _ranges(self) -> DataFrame:
        """The distinct ``_ranges`` purged for each service, each with its latest run.

        Runs on the same day share a range, so the array grows with the number of days, not runs.
        """
        scope = self.table.scope
        policy_columns = ["_mode", "_as_of", "_days"]
        latest = _latest_sync_id_per_group(
            self.policies.filter("_mode <> 'none'"), [*scope, *policy_columns]
        )
        range_list = F.collect_list(F.struct(*policy_columns, "sync_id")).alias(
            "_ranges"
        )
        return latest.groupBy(*scope).agg(range_list)

    def _with_listed_purges(self, rows: DataFrame, ranges: DataFrame) -> DataFrame:
        """Update ``_purged_by`` with a single join, regardless of the number of date columns."""

        def get_purging_run(policy: Column) -> Column:
            return F.when(
                self._covers(self.table.date_columns, policy.getField), policy.sync_id
            )

        latest = F.greatest(
            "_purged_by", F.array_max(F.transform("_ranges", get_purging_run))
        )
        joined = null_safe_join(rows, ranges, self.table.scope, "left")
        return joined.withColumn("_purged_by", latest).drop("_ranges")

    def _with_range_purges(self, rows: DataFrame, purges: DataFrame) -> DataFrame:
        join_keys = [column for column in purges.columns if column != "sync_id"]
        if self.table.period_columns:
            return _with_purged_by(rows, purges, join_keys)
        for column in self.table.date_columns:
            rows = _with_purged_by(
                rows.withColumn("_day", F.to_date(column)), purges, join_keys
            )
        return rows

    @property
    def _versions(self) -> DataFrame:
        """Every row version of a keyed table, with the ``_run`` that delivers it."""
        key = [*self.table.scope, *self.table.key, "sync_id"]
        return union_by_name(
            [self.stored, max_row_per_key(self._admitted, key, self.table.newest_by)]
        )

    def _parents_in_window(self, parent: "TableRefresh", scratch: Scratch) -> DataFrame:
        window_services = self.policies.filter("_mode = 'window'").select("service_id")
        rows = parent._versions.join(window_services, "service_id", "left_semi")
        return find_parent_keys_in_window(
            parent.table, rows, parent.policies, self.policies, scratch
        )

    def _cleared_parents(self, parent_keys: DataFrame | None) -> DataFrame:
        """Return foreign keys paired with the runs that purge their rows.

        A run purges a foreign key if it delivers rows for it or is paired with it in
        ``parent_keys``.
        """
        table = self.table
        columns = [*table.scope, *table.foreign_key, "sync_id"]
        purged_keys = [self._admitted.select(*columns)]
        if parent_keys is not None:
            renamed = parent_keys.select(
                *table.scope, *table.parent.key, "sync_id"
            ).toDF(*columns)
            purged_keys.append(
                renamed.join(self.policies, CALL_KEYS, "semi")
                if table.cascade
                else renamed
            )
        return union_by_name(purged_keys).dropna()


def get_rejected_rows(screened: DataFrame) -> DataFrame:
    """Return the screened rows to quarantine, with their ``reason``."""
    rejected = screened.filter("_reason IS NOT NULL")
    return rejected.drop("_fault").withColumnRenamed("_reason", "reason")


def _with_rejection_reason(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """Add a ``_reason`` to the invalid rows of ``calls``.

    The reason is the call's outcome if the call was rejected, and the row's own fault otherwise.
    """
    outcomes = calls.select(*CALL_KEYS, "outcome").toDF("_service", "_call", "_outcome")
    join_condition = F.expr(
        "service_id = _service AND sync_id = _call AND _fault IS NOT NULL"
    )
    reason = F.expr(f"if(_outcome = '{OK}', _fault, _outcome) AS _reason")
    return rows.join(outcomes, join_condition, "left").select(*rows.columns, reason)


def _mark_as_stored(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_run", F.lit(BEFORE_ALL_RUNS))


def _latest_sync_id_per_group(runs: DataFrame, columns: Sequence[str]) -> DataFrame:
    return runs.groupBy(*columns).agg(F.expr("max(sync_id) AS sync_id"))


def _with_purged_by(
    rows: DataFrame, purges: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Update ``_purged_by`` to the row's matching run in ``purges``, if that run is later."""
    joined = null_safe_join(
        rows, purges.withColumnRenamed("sync_id", "_purge"), join_keys, "left"
    )
    return joined.withColumn("_purged_by", F.expr("greatest(_purged_by, _purge)")).drop(
        "_purge"
    )
