"""The incremental audit summary matches a full recomputation, without jobs rescanning the log."""

import random
from pathlib import Path

import pytest

from nightload.plans import audit
from nightload.plans.audit import AUDIT_CALLS, AUDIT_LOG, AUDIT_SUMMARY, append_audit
from nightload.plans.sync import run_sync
from tests.support import assert_rows, make_df, land, seed_services, spoiled

ENTRIES_SCHEMA = "phase STRING, message STRING, service_id STRING, sync_id BIGINT, logged_at TIMESTAMP_NTZ"


def append(store, *entries: tuple) -> None:
    rows = (entry + ("2021-01-04T00:00:00",) for entry in entries)
    append_audit(store, make_df(store.spark, ENTRIES_SCHEMA, *rows))


def list_table_files(store, name: str, partition_glob: str = "[!_]*") -> list[Path]:
    return list(Path(store.location(name).path).glob(f"{partition_glob}/part-*"))


def assert_summarises_log(store) -> None:
    log = store.read(AUDIT_LOG).collect()
    expected = []
    for phase in ("pre", "post"):
        ids = sorted(entry.id for entry in log if entry.phase == phase)
        assert ids == list(range(1, len(ids) + 1))
    for service_id in {entry.service_id for entry in log}:
        entries = [entry for entry in log if entry.service_id == service_id]
        ids = (
            max((e.id for e in entries if e.phase == p), default=None)
            for p in ("pre", "post")
        )
        applied = {e.sync_id for e in entries if (e.phase, e.message) == ("post", "ok")}
        rejected = {e.sync_id for e in entries if e.message != "ok"} - applied
        run_stats = (
            max(applied, default=None),
            len(rejected),
            min(rejected, default=None),
        )
        expected.append((service_id, len(entries), *ids, *run_stats))
    assert_rows(store.read(AUDIT_SUMMARY), *expected)


def test_append_updates_summary_without_reading_log(store):
    rng = random.Random(2)
    sync_ids = [-3, 1, 2, 3, audit.RUNS_PER_PARTITION, 10**17]
    choices = (
        ["pre", "post"],
        ["ok", "no local date", "held"],
        ["a", "A", "b", None],
        sync_ids,
    )
    all_entries = {("post", "ok", "a", 2)}
    append(store, *all_entries)
    for _ in range(3):
        entries = {tuple(map(rng.choice, choices)) for _ in range(30)}
        with spoiled(*list_table_files(store, AUDIT_LOG)):
            append(store, *entries)
        all_entries |= entries
        assert_summarises_log(store)
    assert_rows(store.read(AUDIT_LOG).drop("id", "logged_at"), *all_entries)


@pytest.mark.parametrize("last_step", ["_add_to_calls", "_add_to_summary"])
def test_append_retry_after_partial_failure_is_idempotent(
    store, monkeypatch, last_step
):
    def fail_after_step(*args, step=getattr(audit, last_step)):
        step(*args)
        raise OSError("the storage went away")

    append(store, ("pre", "held", "a", 1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(audit, last_step, fail_after_step)
        append(store, ("post", "ok", "a", 1))
    append(store, ("post", "ok", "a", 1), ("pre", "held", "a", 2))
    assert_rows(store.read(AUDIT_SUMMARY), ("a", 3, 2, 1, 1, 1, 2))


def test_sync_does_not_read_log_or_old_run_partitions(landing, store):
    seed_services(store, {"service_id": "a", "last_sync_id": 1})
    append(store, ("pre", "ok", "a", 1), ("post", "ok", "a", 1))
    land(landing, [(1, "a", {}), (audit.RUNS_PER_PARTITION, "a", {})])
    with spoiled(
        *list_table_files(store, AUDIT_LOG),
        *list_table_files(store, AUDIT_CALLS, "shelf=0"),
    ):
        run_sync(landing, store)
    assert_rows(
        store.read(AUDIT_SUMMARY), ("a", 4, 2, 2, audit.RUNS_PER_PARTITION, 0, None)
    )
