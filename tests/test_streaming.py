"""Tests for streaming jobs with late data, duplicates, restarts and replayed micro-batches."""

from pathlib import Path

import pytest

from nightload.plans.admission import WAITING_RUNS
from nightload.plans.audit import AUDIT_LOG
from nightload.plans.holds import EARLIER_RUN_HELD, NO_RANGE
from nightload.plans.sync import SyncJob
from nightload.specs import ARTICLES, POS_ITEMS, TableSpec
from nightload.streaming import loads, sync
from nightload.streaming.deliveries import Inbox, Schedule
from tests.support import (
    assert_rows,
    make_df,
    items,
    land,
    open_refusals,
    seed_services,
    spoiled,
    table,
)


class BatchReplayer(Schedule):
    """Process every micro-batch twice to simulate a Spark retry after a pre-commit failure."""

    def start(self, rows, batch_handler, mode="append"):
        def process_twice(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            batch_handler(batch_df, batch_id)

        return super().start(rows, process_twice, mode)


@pytest.fixture
def inbox(spark, tmp_path: Path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def schedule(tmp_path: Path) -> Schedule:
    return BatchReplayer(str(tmp_path / "checkpoint"))


def history(spark, *rows: tuple) -> dict:
    """Build a load_history batch for service a from (sync ID, time of day, bytes) tuples."""
    records = (
        {
            "file_name": f"landing/a/{sync_id}/T-1.csv",
            "loaded_at": load_time and f"2021-01-04T{load_time}",
            "bytes_loaded": size,
        }
        for sync_id, load_time, size in rows
    )
    return {"load_history": table(spark, "load_history", *records)}


def test_each_run_is_applied_once_when_its_marker_arrives(
    spark, landing, store, inbox, schedule
):
    seed_services(store, stores=["a"])
    batch_df = items(
        spark, *[("a", sync_id, "2021-01-03") for sync_id in (1, 1, 2, 3)]
    ).repartition(4)
    land(
        landing,
        [(sync_id, "a", {"pos_items": ""}) for sync_id in (1, 2, 3)],
        pos_items=batch_df,
    )
    markers_df = landing.read("sync_runs")
    first_df = markers_df.filter("sync_id = 1")
    first_two_df = markers_df.filter("sync_id <= 2")
    batches = [{"sync_runs": first_df}, {"sync_runs": first_two_df.union(first_two_df)}]

    job = SyncJob(landing, store, [POS_ITEMS])
    inbox.replay(
        batches, lambda: sync.start_sync(inbox.stream("sync_runs"), job, schedule)
    )
    assert_rows(store.read("pos_items").select("sync_id"), (1,), (1,), (2,))
    assert_rows(
        store.read(AUDIT_LOG).select("phase", "id", "sync_id", "message"),
        *(
            (phase, sync_id, sync_id, "ok")
            for phase in ("pre", "post")
            for sync_id in (1, 2)
        ),
    )


def test_held_runs_are_applied_in_order_after_restart_with_corrected_spec(
    spark, landing, store, inbox, schedule
):
    def process_runs(predicate: str, spec: TableSpec) -> None:
        inbox.deliver("sync_runs", landing.read("sync_runs").filter(predicate))
        job = SyncJob(landing, store, [spec])
        sync.start_sync(inbox.stream("sync_runs"), job, schedule).awaitTermination()

    seed_services(store, stores=["a", "b"])
    runs = [(1, "a", "5"), (2, "a", "5"), (3, "b", "-1"), (4, "b", "")]
    batch_df = items(
        spark, *((shop, sync_id, "2021-01-03") for sync_id, shop, _ in runs)
    )
    land(
        landing,
        [(sync_id, shop, {"pos_items": policy}) for sync_id, shop, policy in runs],
        pos_items=batch_df,
    )

    process_runs("sync_id < 4", TableSpec("pos_items", layout=POS_ITEMS.layout))
    assert_rows(store.read("pos_items").select("sync_id"), (3,))
    assert_rows(
        open_refusals(store),
        ("a", 1, NO_RANGE + "pos_items"),
        ("a", 2, EARLIER_RUN_HELD),
    )
    process_runs("sync_id = 4", POS_ITEMS)
    assert_rows(store.read("pos_items").select("sync_id"), (2,), (3,), (4,))
    assert_rows(store.read(WAITING_RUNS))


def test_upsert_ignores_late_arriving_older_version(spark, store, inbox, schedule):
    def make_articles_batch(*rows):
        columns = ("article_id", "sync_id", "article_name")
        articles = ({"service_id": "a"} | dict(zip(columns, row)) for row in rows)
        return {"articles": table(spark, "articles", *articles)}

    inbox.replay(
        [
            make_articles_batch((1, 2, None), (2, None, "stored")),
            make_articles_batch((1, 1, "old"), (2, 1, "new")),
        ],
        lambda: sync.start_upsert(inbox.stream("articles"), ARTICLES, store, schedule),
    )
    assert_rows(
        store.read("articles").select("article_id", "article_name"),
        (1, None),
        (2, "new"),
    )


def test_sync_state_counts_late_runs_without_regressing(spark, store, inbox, schedule):
    def make_runs_batch(*rows):
        columns = ("sync_id", "service_id", "synced_at_utc")
        return {
            "sync_runs": table(
                spark, "sync_runs", *(dict(zip(columns, row)) for row in rows)
            )
        }

    config_dfs = table(spark, "services", {"service_id": "a"}), table(spark, "stores")
    inbox.replay(
        [
            make_runs_batch(
                (2, "a", "2021-01-04T03:00:00"), (9, None, "2021-01-04T03:00:00")
            ),
            make_runs_batch(
                (1, "a", "2021-01-09T03:00:00"),
                (3, "a", None),
                (4, "b", "2021-01-04T03:00:00"),
            ),
        ],
        lambda: sync.start_state(
            inbox.stream("sync_runs"), *config_dfs, store, schedule
        ),
    )
    assert_rows(
        store.read(sync.SYNC_STATE),
        ("a", 3, 1, 2, "2021-01-03 22:00:00", "2021-01-03"),
        ("b", 1, 1, None, None, None),
    )


def test_hourly_loads_are_deduplicated_across_batches(spark, store, inbox, schedule):
    initial_loads = [
        (1, "10:00:00", None),
        (1, "10:59:59", 0),
        (1, "11:00:00", 5),
        (1, None, 1),
    ]
    inbox.replay(
        [
            history(spark, *initial_loads, *initial_loads),
            history(spark, *initial_loads, (1, "10:30:00", 7)),
        ],
        lambda: loads.start_hourly(inbox.stream("load_history"), store, schedule),
    )
    hourly_df = store.read(loads.HOURLY_LOADS)
    assert_rows(
        hourly_df, ("2021-01-04 10:00:00", 3, 1, 7), ("2021-01-04 11:00:00", 1, 0, 5)
    )


def test_late_load_merges_two_sessions(spark, store, inbox, schedule):
    initial_loads = [
        (2, "10:00:00", 1),
        (2, "10:00:00", 1),
        (3, "11:00:00", 1),
        (4, "11:30:01", 1),
    ]
    inbox.replay(
        [history(spark, *initial_loads), history(spark, (1, "10:30:00", 1))],
        lambda: loads.start_sessions(inbox.stream("load_history"), store, schedule),
    )
    assert_rows(
        store.read(loads.LOAD_SESSIONS).drop("service_id", "delivery"),
        ("2021-01-04 10:00:00", "2021-01-04 11:00:00", 4, 1, 3),
        ("2021-01-04 11:30:01", "2021-01-04 11:30:01", 1, 4, 4),
    )


def test_runs_and_loads_match_regardless_of_arrival_order(
    spark, store, inbox, schedule
):
    def make_runs_batch(*sync_ids):
        defaults = {"service_id": "a", "synced_at_utc": "2021-01-04T10:00:00"}
        return {
            "sync_runs": table(
                spark, "sync_runs", *(defaults | {"sync_id": i} for i in sync_ids)
            )
        }

    def start_query():
        streams = inbox.stream("sync_runs"), inbox.stream("load_history")
        return loads.start_run_matching(*streams, store, schedule)

    first_batch = history(
        spark, (1, "10:00:00", 1), (2, "10:00:01.9", 1), (3, "09:59:59", 1)
    )
    second_batch = history(
        spark, (1, "11:00:00", 1), (1, "11:00:00", 1), (2, "11:00:00.1", 1)
    )
    inbox.replay(
        [make_runs_batch(1) | first_batch, make_runs_batch(2, 3) | second_batch],
        start_query,
    )
    assert_rows(
        loads.summarize_load_delays(store).drop("service_id"),
        *[(1, 3, 0, 3600), (2, 1, 1, 1), (3, 0, None, None)],
    )


def test_routing_uses_window_of_run_registered_after_query_start(
    spark, store, inbox, tmp_path
):
    registered_runs = []

    def read_runs():
        return make_df(
            spark, "service_id STRING, sync_id BIGINT, run_date DATE", *registered_runs
        )

    schedule = Schedule(str(tmp_path / "checkpoint"), every="100 milliseconds")
    query = sync.start_routing(
        inbox.stream("pos_items"), POS_ITEMS, read_runs, store, schedule
    )
    registered_runs.append(("a", 1, "2021-01-10"))
    days = ["2021-01-04", "2021-01-05", "2021-01-10", "2021-01-11", None]
    inbox.deliver(
        "pos_items", items(spark, *(("a", 1, day) for day in days), ("b", 1, days[2]))
    )
    query.processAllAvailable()
    query.stop()
    assert_rows(store.read("pos_items").select("sale_date"), (days[1],), (days[2],))
    assert_rows(
        store.read("pos_items_quarantine").select("sale_date", "arrival"),
        *[
            (days[0], "late"),
            (days[3], "future"),
            (None, "undated"),
            (days[2], "no_run"),
        ],
    )


def test_latest_load_is_selected_by_timestamp_then_file_name(
    spark, store, inbox, schedule
):
    inbox.replay(
        [
            history(spark, (2, "11:00:00", 1)),
            history(spark, (1, "11:00:00", 1), (3, "10:00:00", 1)),
        ],
        lambda: loads.start_freshness(inbox.stream("load_history"), store, schedule),
    )
    assert_rows(
        store.read(loads.LATEST_LOADS).select("table_name", "sync_id"), ("t", 2)
    )


@pytest.mark.parametrize(
    "name", [loads.DISTINCT_LOADS, loads.LOAD_SESSIONS, loads.RUN_EVENTS]
)
def test_micro_batch_prunes_unrelated_date_partitions(
    spark, store, inbox, tmp_path, name
):
    def start_query():
        query_args = (
            inbox.stream("load_history"),
            store,
            Schedule(str(tmp_path / "checkpoint")),
        )
        if name == loads.RUN_EVENTS:
            return loads.start_run_matching(inbox.stream("sync_runs"), *query_args)
        return (
            loads.start_hourly if name == loads.DISTINCT_LOADS else loads.start_sessions
        )(*query_args)

    (today_df,) = history(spark, (1, "10:00:00", 1)).values()
    shift_expr = "stack(2, loaded_at - INTERVAL 3 DAYS, loaded_at + INTERVAL 3 DAYS) AS loaded_at"
    inbox.replay(
        [
            {
                "load_history": today_df.selectExpr(
                    "file_name", shift_expr, "bytes_loaded"
                )
            }
        ],
        start_query,
    )
    with spoiled(*Path(store.location(name).path).glob("table_part=*/part-*")):
        inbox.replay([{"load_history": today_df}], start_query)
    assert store.read(name).count() == 3


def test_late_load_merges_into_multi_day_session(spark, store, inbox, schedule):
    (first_load_df,) = history(spark, (1, "10:00:00", 1)).values()
    timestamps_expr = (
        "sequence(loaded_at, loaded_at + INTERVAL 3 DAYS, INTERVAL 30 MINUTES)"
    )
    loads_df = first_load_df.selectExpr(
        "file_name", f"explode({timestamps_expr}) AS loaded_at", "bytes_loaded"
    )
    inbox.replay(
        [{"load_history": loads_df}, history(spark, (1, "09:30:00", 1))],
        lambda: loads.start_sessions(inbox.stream("load_history"), store, schedule),
    )
    sessions_df = store.read(loads.LOAD_SESSIONS).select("first_load_at", "loads")
    assert_rows(sessions_df, ("2021-01-04 09:30:00", 146))
