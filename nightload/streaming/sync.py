"""Streaming sync jobs, driven by run markers or by individual rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightload.operators.merges import max_row_per_key, union_by_name
from nightload.operators.runs import (
    CALL_KEYS,
    NO_LOCAL_DATE,
    with_run_date,
    label_arrivals,
)
from nightload.plans.admission import WAITING_RUNS
from nightload.plans.audit import AUDIT_SUMMARY, read_open_messages, refusals
from nightload.plans.holds import IS_HELD
from nightload.plans.sync import SyncJob
from nightload.plans.tables import publish_max_per_key, quarantine_of
from nightload.session import run_concurrently
from nightload.sources.layouts import Layout
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore
from nightload.specs import BY_SERVICE, TableSpec
from nightload.streaming.deliveries import Schedule

SYNC_STATE = "sync_state"


def start_sync(markers: DataFrame, job: SyncJob, schedule: Schedule) -> StreamingQuery:
    """Apply each run when its marker, a ``sync_runs`` row, arrives.

    Markers are streamed instead of data rows because a run split across two micro-batches would
    purge the rows from its first batch. Each service's markers must arrive in run order.

    Checkpointed markers are never replayed, so markers for runs that are held or have no local
    date are persisted to the warehouse's ``waiting_runs`` and re-evaluated in every micro-batch.
    """
    warehouse = job.warehouse

    def apply_runs(batch_df: DataFrame, _: int) -> None:
        warehouse.recover(WAITING_RUNS)
        pending_dfs = (
            [warehouse.read(WAITING_RUNS)] if warehouse.exists(WAITING_RUNS) else []
        )
        with Scratch(warehouse.spark) as scratch:
            all_markers = union_by_name([*pending_dfs, batch_df]).filter(
                "service_id IS NOT NULL"
            )
            runs = scratch.save(max_row_per_key(all_markers, CALL_KEYS, []))
            job.run(calls=runs, registry=runs)
            # If the job stops before this write, the micro-batch is replayed from the checkpoint.
            warehouse.renew(
                WAITING_RUNS,
                runs.join(_get_retryable_calls(warehouse), CALL_KEYS, "left_semi"),
            )

    return schedule.start(markers, apply_runs)


def _get_retryable_calls(warehouse: TableStore) -> DataFrame:
    """Return rejected calls that could still be applied after a config change or a later batch."""
    return (
        refusals(read_open_messages(warehouse))
        .filter(f"{IS_HELD} OR outcome = '{NO_LOCAL_DATE}'")
        .join(warehouse.read(AUDIT_SUMMARY), "service_id")
        .filter("coalesce(sync_id > last_applied, true)")
    )


def start_upsert(
    rows: DataFrame, table: TableSpec, warehouse: TableStore, schedule: Schedule
) -> StreamingQuery:
    """Upsert the latest version of each key, regardless of arrival order.

    The target table serves as the state, so executors hold no streaming state.
    """
    key_cols = [*table.scope, *table.key]
    order_cols = ["sync_id", *table.newest_by]

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        publish_max_per_key(
            warehouse, table.name, batch_df, key_cols, order_cols, table.layout
        )

    return schedule.start(rows, upsert_batch)


def start_routing(
    rows: DataFrame,
    table: TableSpec,
    read_runs: Callable[[], DataFrame],
    staging: TableStore,
    schedule: Schedule,
) -> StreamingQuery:
    """Stage rows that fall within their run's window and quarantine the rest.

    Each row is checked against its own run's date, whereas a watermark would use the latest event
    time seen. ``read_runs`` reloads the dated runs per micro-batch to pick up new registrations.
    """

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = label_arrivals(batch_df, read_runs(), list(table.date_columns))
        routes = {
            table.name: labelled_df.filter("arrival = 'in_window'"),
            quarantine_of(table.name): labelled_df.filter("arrival <> 'in_window'"),
        }
        run_concurrently(
            staging.spark,
            [partial(staging.put, name, batch_id, df) for name, df in routes.items()],
        )

    return schedule.start(rows, route_batch)


def start_state(
    runs: DataFrame,
    services: DataFrame,
    stores: DataFrame,
    store: TableStore,
    schedule: Schedule,
    layout: Layout = BY_SERVICE,
) -> StreamingQuery:
    """Maintain the ``sync_state`` table with each service's run counts and latest dated run.

    The streaming aggregation keeps one state row per service and emits only updated rows.
    """
    dated_sync_id = "if(run_date IS NULL, NULL, sync_id)"
    state_df = (
        with_run_date(runs.filter("service_id IS NOT NULL"), services, stores)
        .groupBy("service_id")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("count_if(run_date IS NULL) AS undated_runs"),
            F.expr(f"max({dated_sync_id}) AS last_sync_id"),
            F.expr(f"max_by(local_time, {dated_sync_id}) AS synced_at"),
            F.expr(f"max_by(run_date, {dated_sync_id}) AS sync_date"),
        )
    )

    def publish_state(updates_df: DataFrame, _: int) -> None:
        # Materialize the batch so the stateful plan runs only once; the merge reads it twice.
        with Scratch(store.spark) as scratch:
            saved_df = scratch.save(updates_df)
            publish_max_per_key(
                store, SYNC_STATE, saved_df, ["service_id"], ["runs"], layout
            )

    return schedule.start_aggregate(state_df, publish_state)
