"""Batches that fail receipt validation hold their run; valid empty batches purge existing rows."""

from datetime import datetime
from pathlib import Path

import pytest

from nightload.functions.checksums import checksum
from nightload.plans import holds
from nightload.plans.fleet import extract_fleet
from nightload.plans.submit import RunIdConflictError, land_batches, submit_run
from nightload.plans.sync import run_sync
from nightload.sources.claims import claim_run
from nightload.sources.databases import DataFrameSource
from nightload.sources.layouts import BY_RUN
from nightload.sources.locations import Location
from nightload.sources.receipts import read_receipts
from nightload.sources.store import TableStore
from nightload.specs import TableSpec
from tests.support import (
    assert_rows,
    list_data_files,
    make_extract,
    make_df,
    land,
    manifest,
    open_refusals,
    seed_services,
    read_service_states,
)

SALES = "service_id STRING, sync_id BIGINT, n INT"


def test_checksum_depends_on_values_and_duplicates_but_not_order_or_type_width(spark):
    def compute_checksum(schema: str, *rows: tuple):
        df = make_df(spark, schema, *rows)
        return df.select(checksum(df.schema)).first()[0]

    narrow_schema = "a INT, b DECIMAL(5,2)"
    baseline = compute_checksum(narrow_schema, (1, "-2.50"), (None, "0"))
    assert baseline == compute_checksum(
        "B DECIMAL(30,6), a BIGINT, c INT", ("0", None, None), ("-2.5", 1, None)
    )
    assert baseline != compute_checksum(narrow_schema, (1, "-2.51"), (None, "0"))
    assert baseline != compute_checksum(narrow_schema, (1, "-2.50"), *[(None, "0")] * 3)
    assert compute_checksum("a STRING, b STRING", ("x", None)) != compute_checksum(
        "a STRING, b STRING", (None, "x")
    )
    assert compute_checksum("a MAP<STRING, INT>", ({"k": 1},)) != compute_checksum(
        "a MAP<STRING, INT>", ({"k": 2},)
    )


def test_corrupt_batches_hold_only_their_service_until_resent(spark, landing, store):
    service_ids = [
        "whole",
        "empty",
        "missing",
        "short",
        "altered",
        "torn",
        "unsigned",
        "retyped",
    ]
    runs = [
        (sync_id, service_id, {"sales": "-1"})
        for sync_id, service_id in enumerate(service_ids)
    ]
    seed_services(store, *({"service_id": service_id} for service_id in service_ids))
    store.create(
        "sales",
        make_df(spark, SALES, *((service_id, None, 0) for service_id in service_ids)),
    )
    land(landing, [*runs, (9, "short", {"sales": ""})])
    sent_rows = [
        (service_id, sync_id, n)
        for sync_id, service_id, _ in runs
        if service_id != "empty"
        for n in (1, 2)
    ]
    sent_rows.append(("short", 9, 3))
    sales_df = make_df(spark, SALES, *sent_rows, ("intruder", 0, 7))
    registry_df = landing.read("sync_runs")
    sales_spec = TableSpec("sales")
    landed_filter = "service_id NOT IN ('missing', 'unsigned')"
    unmatched_df = land_batches(
        landing,
        sales_spec,
        sales_df.filter(landed_filter),
        registry_df.filter(landed_filter),
    )
    assert_rows(unmatched_df, ("intruder", 0, 7))

    # Simulate corruption of the landed batches.
    landing.put("sales", 3, sales_df.filter("sync_id = 3 AND n = 1"), BY_RUN)
    landing.put("sales", 4, sales_df.filter("sync_id = 4").replace(2, 5, "n"), BY_RUN)
    (truncated_file,) = Path(landing.location("sales").path).glob("table_part=5/part-*")
    truncated_file.write_bytes(truncated_file.read_bytes()[:100])
    landing.put("sales", 6, sales_df.filter("sync_id = 6"), BY_RUN)
    retyped_df = sales_df.withColumn("n", sales_df["n"].cast("string"))
    landing.put("sales", 7, retyped_df.filter("sync_id = 7"), BY_RUN)

    run_sync(landing, store)
    assert_rows(
        store.read("sales"),
        *sent_rows[:2],
        *((service_id, None, 0) for service_id in service_ids[2:]),
    )
    assert_rows(read_service_states(store).dropna(), ("whole", 0), ("empty", 1))
    assert_rows(
        open_refusals(store),
        ("missing", 2, holds.BATCH_MISSING + "sales"),
        ("short", 3, holds.ROW_COUNT_MISMATCH + "sales"),
        ("short", 9, holds.EARLIER_RUN_HELD),
        ("altered", 4, holds.CONTENT_MISMATCH + "sales"),
        ("torn", 5, holds.ROW_COUNT_MISMATCH + "sales"),
        ("unsigned", 6, holds.NO_RECEIPT + "sales"),
        ("retyped", 7, holds.CONTENT_MISMATCH + "sales"),
    )

    land_batches(landing, sales_spec, sales_df, registry_df)
    run_sync(landing, store)
    assert_rows(store.read("sales"), *sent_rows)
    assert_rows(store.read("sales_quarantine"))
    assert_rows(open_refusals(store))


def test_submit_run_writes_receipts_and_rejects_conflicting_run_id(
    spark, landing, store, tmp_path
):
    def submit(service_id: str, sync_id: int, *values: int) -> None:
        sales_df = make_df(spark, "n INT", *zip(values))
        extract = make_extract(
            tmp_path / f"{service_id}-{len(values)}", "sales", sales_df, "-1"
        )
        submit_run(extract, landing, service_id, sync_id, datetime(2024, 1, 22))

    seed_services(store, {"service_id": "a"}, {"service_id": "b"})
    store.create("sales", make_df(spark, SALES, ("a", None, 0), ("b", None, 0)))
    submit("a", 41, 9)
    submit("a", 41, 1, 1)
    submit("b", 42)
    files_before = list_data_files(landing.root)
    with pytest.raises(RunIdConflictError, match="41 belongs to service 'a'"):
        submit("b", 41, 2)
    assert list_data_files(landing.root) == files_before
    assert_rows(
        read_receipts(landing).select("service_id", "row_count"), ("a", 2), ("b", 0)
    )

    run_sync(landing, store)
    assert_rows(store.read("sales"), ("a", 41, 1), ("a", 41, 1))


def test_corrupt_fleet_extract_holds_only_affected_runs(spark, landing, store):
    service_ids = ["whole", "empty", "lost", "altered"]
    manifest_entry = {"table": "sales", "comment1": "-1"}
    seed_services(
        store,
        *(
            {"service_id": service_id, "manifest": manifest(manifest_entry)}
            for service_id in service_ids
        ),
    )
    store.create(
        "sales",
        make_df(spark, SALES, *((service_id, None, 0) for service_id in service_ids)),
    )
    sent_rows = [
        (service_id, sync_id, n)
        for sync_id, service_id in enumerate(service_ids)
        if service_id != "empty"
        for n in (1, 2)
    ]
    source = DataFrameSource(
        {"sales": make_df(spark, SALES, *sent_rows).drop("sync_id")}
    )
    runs_df = make_df(
        spark,
        "service_id STRING, sync_id BIGINT, synced_at_utc TIMESTAMP_NTZ, run_date DATE",
        *(
            (service_id, sync_id, "2024-01-22T12:00:00", "2024-01-22")
            for sync_id, service_id in enumerate(service_ids)
        ),
    )
    extract_fleet(store.read("services"), runs_df, source, landing)

    # Simulate corruption of the landed batches.
    landing.replace(
        "sales",
        make_df(spark, SALES, *sent_rows[:2], ("altered", 3, 1), ("altered", 3, 5)),
    )
    Path(
        landing.location("sales").path, "table_part=0", "part-torn.parquet"
    ).write_bytes(b"PAR1")
    run_sync(landing, store)
    assert_rows(
        store.read("sales"), *sent_rows[:2], ("lost", None, 0), ("altered", None, 0)
    )
    assert_rows(
        open_refusals(store),
        ("lost", 2, holds.ROW_COUNT_MISMATCH + "sales"),
        ("altered", 3, holds.CONTENT_MISMATCH + "sales"),
    )

    extract_fleet(store.read("services"), runs_df, source, landing)
    run_sync(landing, store)
    assert_rows(store.read("sales"), *sent_rows)
    assert_rows(open_refusals(store))


def test_conflicting_run_id_is_rejected_while_owner_is_writing(
    spark, landing, tmp_path, monkeypatch
):
    extracts = {
        service_id: make_extract(
            tmp_path / service_id, "sales", make_df(spark, "n INT", (n,)), "-1"
        )
        for n, service_id in enumerate("ab")
    }

    def put_then_submit_conflicting_run(*args) -> None:
        monkeypatch.undo()
        TableStore.put(*args)
        with pytest.raises(RunIdConflictError):
            submit_run(extracts["b"], landing, "b", 41, datetime(2024, 1, 22))

    monkeypatch.setattr(TableStore, "put", put_then_submit_conflicting_run)
    submit_run(extracts["a"], landing, "a", 41, datetime(2024, 1, 22))
    assert_rows(landing.read("sales"), ("a", 41, 0))


def test_first_writer_wins_concurrent_run_id_claims(landing, monkeypatch):
    def write_after_competing_claim(*args) -> None:
        monkeypatch.undo()
        claim_run(landing, "b", 41)
        Location.write_text(*args)

    monkeypatch.setattr(Location, "write_text", write_after_competing_claim)
    for _ in range(2):
        with pytest.raises(RunIdConflictError):
            claim_run(landing, "a", 41)
        claim_run(landing, "b", 41)
