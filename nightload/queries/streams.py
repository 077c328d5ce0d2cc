"""Replay full tables through the streaming jobs in two deliveries, with a restart in between."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightload.functions.totals import total
from nightload.operators.merges import union_by_name
from nightload.operators.runs import CALL_KEYS, OK, get_pending_runs
from nightload.plans.audit import AUDIT_LOG, POST_LOAD, read_open_messages, refusals
from nightload.plans.holds import IS_HELD
from nightload.plans.sync import SyncJob
from nightload.plans.tables import quarantine_of
from nightload.queries.common import dated_runs, create_scratch_warehouse
from nightload.reports.sales import item_totals
from nightload.sources.dataset import Dataset
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore
from nightload.specs import ARTICLES, POS_ITEMS, TableSpec
from nightload.streaming import loads, sync
from nightload.streaming.deliveries import Inbox, Schedule, split_in_two


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync POS items from a stream of run markers, then aggregate by service, date and run."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset, [POS_ITEMS])
    job = SyncJob(
        Dataset(spark, data_dir, offered=[POS_ITEMS.name]), warehouse, [POS_ITEMS]
    )
    median_sync_id = (
        get_pending_runs(dated_runs(dataset))
        .select(F.percentile_approx("sync_id", 0.5))
        .first()[0]
    )
    marker_batches = split_in_two(
        dataset.read("sync_runs"), F.col("sync_id") <= F.lit(median_sync_id)
    )
    _replay_deliveries(
        spark,
        [{"sync_runs": rows} for rows in marker_batches],
        lambda runs, _, schedule: sync.start_sync(runs, job, schedule),
    )
    return item_totals(
        warehouse.read("pos_items"), "service_id", "sale_date", "sync_id"
    )


def stream_held_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stream with the POS date column unset, then configure it and restart.

    The first delivery contains each service's run markers preceding its first run on or after
    4 January 2021. Runs with a windowed refresh are held, and markers are never redelivered.
    For each service that had a pending run, return the held run and published row counts before
    the restart, along with the final warehouse totals.
    """
    dataset = Dataset(spark, data_dir, offered=[POS_ITEMS.name])
    scratch = Scratch(spark)
    warehouse = create_scratch_warehouse(dataset, [POS_ITEMS])
    markers = dataset.read("sync_runs")
    inbox = Inbox(spark, scratch.path("inbox"))
    schedule = Schedule(scratch.path("checkpoint"))
    post_cutoff_markers = markers.filter(
        "synced_at_utc >= TIMESTAMP_NTZ '2021-01-04 00:00:00'"
    )
    cutoff_ids = scratch.save(
        post_cutoff_markers.groupBy("service_id").agg(
            F.expr("min(sync_id) AS first_late")
        )
    )
    second_delivery, first_delivery = split_in_two(
        markers.join(cutoff_ids, "service_id", "left"), F.expr("sync_id >= first_late")
    )

    def process_delivery(rows: DataFrame, spec: TableSpec) -> None:
        job = SyncJob(dataset, TableStore(spark, warehouse.root), [spec])
        start_query = partial(sync.start_sync, inbox.stream("sync_runs"), job, schedule)
        inbox.replay([{"sync_runs": rows.select(*markers.columns)}], start_query)

    process_delivery(first_delivery, replace(POS_ITEMS, date_columns=()))
    held_runs = refusals(read_open_messages(warehouse)).filter(IS_HELD)
    counts_before_restart = [
        scratch.save(rows.groupBy("service_id").agg(F.count("*").alias(name)))
        for name, rows in (
            ("held_runs", held_runs),
            ("rows_at_stop", warehouse.read("pos_items")),
        )
    ]
    process_delivery(second_delivery, POS_ITEMS)

    pending_services = get_pending_runs(dated_runs(dataset)).select("service_id")
    finalized_runs = warehouse.read(AUDIT_LOG).filter(
        f"phase = '{POST_LOAD}' AND message = '{OK}'"
    )
    final_items = warehouse.read("pos_items").selectExpr(
        "service_id", "1 AS final_rows", "amount"
    )
    count_aggs = (
        total(name, "bigint").alias(name)
        for name in ("held_runs", "rows_at_stop", "final_rows")
    )
    return (
        union_by_name(
            [
                pending_services,
                *counts_before_restart,
                final_items,
                finalized_runs.select("service_id", "message"),
            ]
        )
        .groupBy("service_id")
        .agg(
            *count_aggs,
            total("amount").alias("amount"),
            F.expr("count(message) AS ok_entries"),
        )
        .join(pending_services, "service_id", "left_semi")
    )


def stream_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order article versions and return the latest version of each article."""
    store = _replay_deliveries(
        spark,
        _split_into_two_deliveries(
            "articles", Dataset(spark, data_dir).read("articles")
        ),
        lambda rows, store, schedule: sync.start_upsert(
            rows, ARTICLES, store, schedule
        ),
    )
    return store.read("articles")


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route landed POS rows to staging or quarantine, then aggregate by batch and arrival status."""
    dataset = Dataset(spark, data_dir)
    read_runs = partial(dated_runs, dataset)
    staging = _replay_deliveries(
        spark,
        _split_into_two_deliveries("pos_items", dataset.landed("pos_items")),
        lambda rows, store, schedule: sync.start_routing(
            rows, POS_ITEMS, read_runs, store, schedule
        ),
    )
    routed = union_by_name(
        [staging.read("pos_items"), staging.read(quarantine_of("pos_items"))]
    )
    return item_totals(routed, *CALL_KEYS, "arrival")


def stream_sync_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's latest sync state from runs that may arrive out of order."""
    dataset = Dataset(spark, data_dir)
    services = dataset.read("services")
    stores = dataset.read("stores")
    store = _replay_deliveries(
        spark,
        _split_into_two_deliveries("sync_runs", dataset.read("sync_runs")),
        lambda runs, store, schedule: sync.start_state(
            runs, services, stores, store, schedule
        ),
    )
    return store.read(sync.SYNC_STATE)


def stream_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load for each service and table."""
    return _replay_loads(spark, data_dir, loads.start_freshness).read(
        loads.LATEST_LOADS
    )


def stream_hourly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly load throughput."""
    return _replay_loads(spark, data_dir, loads.start_hourly).read(loads.HOURLY_LOADS)


def stream_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each service's file loads into sessions."""
    store = _replay_loads(spark, data_dir, loads.start_sessions)
    return store.read(loads.LOAD_SESSIONS).drop("delivery")


def stream_run_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between each run and its file loads."""
    dataset = Dataset(spark, data_dir)
    batch_pairs = zip(
        split_in_two(dataset.read("sync_runs")),
        split_in_two(dataset.read("load_history")),
    )
    deliveries = [
        {"sync_runs": runs, "load_history": history} for runs, history in batch_pairs
    ]
    return loads.summarize_load_delays(
        _replay_deliveries(spark, deliveries, loads.start_run_matching)
    )


def _split_into_two_deliveries(
    table: str, rows: DataFrame
) -> list[dict[str, DataFrame]]:
    return [{table: batch} for batch in split_in_two(rows)]


def _replay_loads(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> TableStore:
    history = Dataset(spark, data_dir).read("load_history")
    return _replay_deliveries(
        spark, _split_into_two_deliveries("load_history", history), start_query
    )


def _replay_deliveries(
    spark: SparkSession,
    deliveries: Sequence[Mapping[str, DataFrame]],
    start_query: Callable[..., StreamingQuery],
) -> TableStore:
    """Run ``start_query(*streams, store, schedule)`` after each delivery and return the store."""
    scratch = Scratch(spark)
    inbox = Inbox(spark, scratch.path("inbox"))
    store = scratch.store("warehouse")
    schedule = Schedule(scratch.path("checkpoint"))
    inbox.replay(
        deliveries,
        lambda: start_query(*map(inbox.stream, deliveries[0]), store, schedule),
    )
    return store
