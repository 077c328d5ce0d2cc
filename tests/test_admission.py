"""Tests for unconfigured tables, declared keys, held runs and recovery of rejected runs."""

from datetime import datetime
from pathlib import Path

import pytest

from nightload.operators.refresh import NULL_KEY, OUTSIDE_RANGE
from nightload.operators.runs import NO_LOCAL_DATE
from nightload.plans import holds
from nightload.plans.audit import AUDIT_LOG, refusals
from nightload.plans.extract import TABLE_LIST_SCHEMA
from nightload.plans.settings import set_zone
from nightload.plans.submit import submit_run
from nightload.plans.sync import SyncJob, recover_rejected_runs, run_sync
from nightload.sources.store import TableStore
from nightload.specs import POS_ITEMS, TableSpec
from tests.support import (
    assert_rows,
    list_data_files,
    make_df,
    items,
    land,
    seed_services,
    spoiled,
)

BANKS_SCHEMA = "service_id STRING, sync_id BIGINT, day DATE"


def read_sync_state(warehouse):
    return warehouse.read("services").select("service_id", "last_sync_id")


@pytest.fixture
def submit(spark, landing, tmp_path):
    """Return a helper that submits a run of ``lines`` rows with an optional declared key."""

    def submit_lines(
        service_id: str, sync_id: int, key: list[str] | None, *rows: tuple
    ) -> None:
        extract_store = TableStore(spark, str(tmp_path / f"extract-{sync_id}"))
        run_tables_df = make_df(spark, TABLE_LIST_SCHEMA, (1, "lines", "", "", key))
        extract_store.replace_all(
            {
                "lines": make_df(spark, "id INT, n INT", *rows),
                "run_tables": run_tables_df,
            }
        )
        submit_run(extract_store, landing, service_id, sync_id, datetime(2024, 1, 22))

    return submit_lines


def test_replaces_unconfigured_table_and_holds_runs_that_need_a_spec(
    spark, landing, store
):
    seed_services(store, *({"service_id": service} for service in "abc"))
    store.create(
        "banks",
        make_df(
            spark, BANKS_SCHEMA, *((service, None, "2021-01-03") for service in "abc")
        ),
    )
    runs = [(1, "a", {"banks": "-1", "a_view": "5"}), (2, "b", {"banks": ""})]
    runs += [
        (3, "b", {"banks": "5"}),
        (4, "b", {"banks": ""}),
        (5, "c", {"stores": "-1"}),
    ]
    batch_df = make_df(
        spark, BANKS_SCHEMA, *((service, i, "2021-01-04") for i, service, _ in runs[:4])
    )
    land(landing, runs, banks=batch_df, stores=batch_df.limit(0))

    job = SyncJob(landing, store)
    job.run(batch_df.filter("sync_id < 4"))
    job.run(batch_df.filter("sync_id = 4"))
    job.run()
    expected_banks = [("a", 1), ("b", None), ("b", 2), ("c", None)]
    assert_rows(store.read("banks").drop("day"), *expected_banks)
    assert_rows(store.read("banks_quarantine"))
    assert_rows(read_sync_state(store), ("a", 1), ("b", 2), ("c", None))
    assert_rows(
        refusals(store.read(AUDIT_LOG)),
        ("b", 3, holds.NO_RANGE + "banks"),
        ("b", 4, holds.EARLIER_RUN_HELD),
        ("c", 5, holds.TABLE_NAME_CONFLICT + "stores"),
    )

    run_sync(landing, store, [TableSpec("banks", date_columns=("day",))])
    assert_rows(
        store.read("banks").drop("day"), ("a", 1), ("b", 3), ("b", 4), ("c", None)
    )
    assert_rows(read_sync_state(store), ("a", 1), ("b", 4), ("c", None))


def test_upserts_by_declared_key_without_rereading_applied_runs(landing, store, submit):
    seed_services(store, {"service_id": "a"}, {"service_id": "b"})
    submit("a", 1, ["ID"], (1, 10), (2, 20), (None, 0))
    submit("b", 2, None, (1, 10), (1, 10))
    run_sync(landing, store)
    applied_files = list(Path(landing.location("lines").path).rglob("part-*"))
    submit("a", 3, ["id"], (2, None))
    with spoiled(*applied_files):
        run_sync(landing, store)
    expected_lines = [("a", 1, 1, 10), ("a", 3, 2, None), *[("b", 2, 1, 10)] * 2]
    assert_rows(store.read("lines"), *expected_lines)
    assert_rows(store.read("lines_quarantine"), ("a", 1, None, 0, NULL_KEY))

    submit("a", 4, ["id"], (3, 30))
    run_sync(landing, store, [TableSpec("lines", key=("n",))])
    assert_rows(store.read("lines"), *expected_lines)
    assert_rows(read_sync_state(store), ("a", 3), ("b", 2))
    assert_rows(refusals(store.read(AUDIT_LOG)), ("a", 4, holds.KEY_CONFLICT + "lines"))


def test_recovers_rejected_run_from_quarantine_alone(spark, landing, store):
    seed_services(store, {"service_id": "b", "timezone": "Nowhere"})
    runs = [(1, "a", {"pos_items": "5"}), (2, "b", {"pos_items": "5"})]
    batch_df = items(
        spark, *[("a", 1, "2021-01-03")] * 2, ("a", 1, None), ("b", 2, "2021-01-03")
    )
    land(landing, runs, pos_items=batch_df)
    run_sync(landing, store, [POS_ITEMS])
    landing.replace("pos_items", batch_df.limit(0))

    set_zone(store, make_df(spark, "service_id STRING", ("a",)), "UTC")
    recover_rejected_runs(landing, store, [POS_ITEMS])
    assert_rows(store.read("pos_items").select("service_id"), ("a",), ("a",))
    quarantine_df = store.read("pos_items_quarantine").select("service_id", "reason")
    assert_rows(quarantine_df, ("a", OUTSIDE_RANGE), ("b", NO_LOCAL_DATE))
    assert_rows(read_sync_state(store), ("a", 1), ("b", None))
    audit_df = (
        store.read(AUDIT_LOG).filter("service_id = 'a'").select("phase", "message")
    )
    assert_rows(audit_df, ("pre", NO_LOCAL_DATE), ("pre", "ok"), ("post", "ok"))

    files_before = [list_data_files(store.location(name)) for name in store.tables()]
    recover_rejected_runs(landing, store, [POS_ITEMS])
    assert files_before == [
        list_data_files(store.location(name)) for name in store.tables()
    ]
