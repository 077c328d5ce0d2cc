"""Tests for run dates, run validation, refresh policies, sync state and the audit log."""

from nightload.operators import runs
from nightload.operators.file_loads import standard_loads
from nightload.plans.audit import AUDIT_LOG, append_audit
from tests.support import assert_rows, list_data_files, make_df, table

NO_ROW = object()


def test_run_timezone_falls_back_from_store_to_service_to_default(spark):
    synced_at_utc = "2024-01-20T03:30:00"
    cases = [
        ("Asia/Tokyo", "US/Eastern", synced_at_utc, "store", "2024-01-20 12:30:00"),
        (" ", " America/Mexico_City ", synced_at_utc, "service", "2024-01-19 21:30:00"),
        (NO_ROW, "", synced_at_utc, "default", "2024-01-19 22:30:00"),
        ("+05:30", NO_ROW, synced_at_utc, "store", "2024-01-20 09:00:00"),
        ("EST", NO_ROW, synced_at_utc, "store", "2024-01-19 22:30:00"),
        (None, NO_ROW, synced_at_utc, None, None),
        (NO_ROW, "UTC", None, "service", None),
        (NO_ROW, None, "2024-03-10T07:00:00", "default", "2024-03-10 03:00:00"),
        (NO_ROW, None, "2024-11-03T05:30:00", "default", "2024-11-03 01:30:00"),
        (NO_ROW, None, "2024-11-03T06:30:00", "default", "2024-11-03 01:30:00"),
        *(
            (invalid_zone, "UTC", synced_at_utc, "store", None)
            for invalid_zone in [
                "Mars/Olympus",
                "asia/tokyo",
                "PST",
                "+25:00",
                "-6:00",
                "UTC,UTC",
            ]
        ),
    ]

    def make_timezone_df(table_name, zone_index):
        zones = ((str(i), case[zone_index]) for i, case in enumerate(cases))
        rows = (
            {"service_id": service_id, "timezone": zone}
            for service_id, zone in zones
            if zone is not NO_ROW
        )
        return table(spark, table_name, *rows)

    registry_rows = [
        {"sync_id": i, "service_id": str(i), "synced_at_utc": case[2]}
        for i, case in enumerate(cases)
    ]
    dated_runs_df = runs.with_run_date(
        table(spark, "sync_runs", *registry_rows),
        make_timezone_df("services", 1),
        make_timezone_df("stores", 0),
    )
    assert_rows(
        dated_runs_df.select("sync_id", "zone_source", "local_time"),
        *((i, *case[3:]) for i, case in enumerate(cases)),
    )


def test_first_table_listing_determines_refresh_policy(spark):
    listings_df = make_df(
        spark,
        "row_id BIGINT, sync_id BIGINT, table_name STRING, comment1 STRING, comment2 STRING",
        (2, 1, "ARTICLES", "-1", ""),
        (1, 1, " Articles ", None, None),
        (3, 1, None, "5", ""),
        (4, None, "articles", "5", "last year + ytd"),
    )
    assert_rows(
        runs.classify_listings(listings_df).drop("sync_id"),
        (1, "articles", "none", None, True),
        (2, "articles", "full", None, False),
        (3, None, "window", 5, False),
        (4, "articles", "year", None, False),
    )


def test_state_advances_to_highest_sync_id_and_never_regresses(spark):
    services_df = table(
        spark,
        "services",
        {"service_id": "new"},
        {"service_id": "ahead", "last_sync_id": 9, "sync_date": "2021-01-09"},
        {"service_id": "idle"},
    )
    loaded_runs_df = make_df(
        spark,
        "service_id STRING, sync_id BIGINT, local_time TIMESTAMP_NTZ, run_date DATE",
        ("new", 1, "2021-01-05T23:00:00", "2021-01-05"),
        ("new", 2, "2021-01-04T22:00:00", "2021-01-04"),
        ("ahead", 8, "2021-01-10T22:00:00", "2021-01-10"),
        ("unknown", 3, "2021-01-04T22:00:00", "2021-01-04"),
    )
    updated_df = runs.advance_state(services_df, loaded_runs_df)
    assert updated_df.dtypes == services_df.dtypes
    assert_rows(
        updated_df.select("service_id", "last_sync_id", "synced_at", "sync_date"),
        ("new", 2, "2021-01-04 22:00:00", "2021-01-04"),
        ("ahead", 9, None, "2021-01-09"),
        ("idle", None, None, None),
    )


def test_only_file_names_matching_standard_pattern_are_parsed(spark):
    file_names = [
        "landing/a-1/007/ My-Table -12.csv",
        "landing/a/1/t-1.csv\n",
        "landing/a/1/t-1.CSV",
        "landing//1/t-1.csv",
        "landing/a/1/-1.csv",
        f"landing/a/{'9' * 19}/t-1.csv",
        "old/landing/a/1/t-1.csv",
    ]
    history_df = table(
        spark, "load_history", *({"file_name": name} for name in file_names)
    )
    parsed_df = standard_loads(history_df).select("service_id", "sync_id", "table_name")
    assert_rows(parsed_df, ("a-1", 7, "my-table"))


def test_append_audit_continues_id_sequence_and_preserves_existing_files(spark, store):
    def make_audit_df(*rows):
        calls_df = make_df(
            spark, "phase STRING, service_id STRING, sync_id BIGINT", *rows
        )
        return calls_df.selectExpr(
            "*", "'ok' AS message", "TIMESTAMP_NTZ '2021-01-01' AS logged_at"
        )

    append_audit(
        store, make_audit_df(("pre", "b", 2), ("pre", None, 1), ("post", "b", 2))
    )
    files_before = list_data_files(store.location(AUDIT_LOG))
    append_audit(
        store, make_audit_df(("pre", None, 1), ("pre", "a", 0), ("post", "a", 0))
    )

    assert files_before < list_data_files(store.location(AUDIT_LOG))
    assert_rows(
        store.read(AUDIT_LOG).select("phase", "id", "sync_id"),
        *[("pre", 1, 1), ("pre", 2, 2), ("pre", 3, 0), ("post", 1, 2), ("post", 2, 0)],
    )
