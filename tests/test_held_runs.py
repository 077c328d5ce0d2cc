"""Tests for applying runs deferred by an earlier job."""

from nightload.plans.batches import QuarantinedBatches
from nightload.plans.sync import run_sync
from nightload.specs import TableSpec
from tests.support import assert_rows, make_df, land, seed_services

SALES = "service_id STRING, sync_id BIGINT, day DATE"


def test_deferred_run_is_applied_without_quarantine_lookup(
    spark, landing, store, monkeypatch
):
    monkeypatch.delattr(QuarantinedBatches, "complete")
    seed_services(store, {"service_id": "a"})
    store.create("sales", make_df(spark, SALES, ("a", None, "2021-01-04")))
    land(
        landing,
        [(1, "a", {"sales": "5"})],
        sales=make_df(spark, SALES, ("a", 1, "2021-01-03")),
    )
    run_sync(landing, store)
    assert_rows(store.read("sales"), ("a", None, "2021-01-04"))
    run_sync(landing, store, [TableSpec("sales", date_columns=("day",))])
    assert_rows(store.read("sales"), ("a", 1, "2021-01-03"))
