"""A fleet-wide extract produces the same result as extracting each service separately."""

import json
import re
from collections import Counter
from dataclasses import replace

import pytest

from nightload.operators.fleet import planned_entries
from nightload.plans import fleet
from nightload.plans.sync import run_sync
from nightload.queries.common_sql import RUNS
from nightload.queries.extraction import fleet_manifest_extract
from nightload.sources.databases import DataFrameSource
from nightload.specs import POS_ITEMS
from tests.support import (
    assert_rows,
    to_multiset,
    connect_duckdb,
    make_df,
    manifest,
    seed_services,
)

LOOK_BACK_ENTRY = {
    "table": "SALES",
    "filter": "day >= DATE() - 1 AND day <= DATE()",
    "comment1": "1",
}
# The invalid and malicious entries are synthetic test data.
MANIFESTS = {
    "east": manifest(
        LOOK_BACK_ENTRY,
        {"table": "sales", "comment1": "-1"},
        {
            "table": "tags",
            "join": "JOIN sales USING (n)",
            "filter": "sales.day = DATE()",
        },
    ),
    "west": manifest(
        LOOK_BACK_ENTRY | {"fields": "SALES.DAY"},
        {"table": "tags", "active": "false"},
        {"table": "tags", "filter": "1 / (n - 3) > 0"},
        {"table": "absent"},
        {"table": " "},
    ),
    "top": manifest(
        {"table": "sales", "order": "n DESC", "limit": "2"},
        {"table": "tags", "filter": "n IN (SELECT 1)"},
    ),
    "sly": manifest(
        {"table": "sales", "filter": "reflect('java.lang.Math', 'random') > '0'"},
        {"table": "tags", "fields": "absent"},
    ),
    "lost": manifest(LOOK_BACK_ENTRY),
    "cut": manifest(LOOK_BACK_ENTRY)[:-1],
}
RUN_DATES = {
    "east": "2021-01-05",
    "west": "2021-01-04",
    "top": "2021-01-04",
    "sly": "2021-01-04",
}


def extract_all(spark, landing, store):
    seed_services(
        store, *({"service_id": i, "manifest": text} for i, text in MANIFESTS.items())
    )
    sales = [(s, f"2021-01-0{n}", n) for s in MANIFESTS for n in (3, 4, 5, 5)]
    # On the date that east's join filters on, only another service has a sale with n = 3.
    sales += [("west", "2021-01-05", 3), ("east", None, None)]
    tags = [(service, n) for service in MANIFESTS for n in (3, 5, None)]
    source = DataFrameSource(
        {
            "sales": make_df(spark, "service_id STRING, day DATE, n INT", *sales),
            "tags": make_df(spark, "service_id STRING, n INT", *tags),
        }
    )
    runs_df = make_df(
        spark,
        "service_id STRING, sync_id BIGINT, synced_at_utc TIMESTAMP_NTZ, run_date DATE",
        *(
            (s, i, f"{day}T12:00:00", day)
            for i, (s, day) in enumerate(RUN_DATES.items())
        ),
    )
    return fleet.extract_fleet(store.read("services"), runs_df, source, landing)


@pytest.mark.parametrize(("shapes_per_pass", "window_limit"), [(500, 1000), (3, 1)])
def test_applies_fields_filter_date_and_limit_per_service(
    spark, landing, store, monkeypatch, shapes_per_pass, window_limit
):
    monkeypatch.setattr(fleet, "SHAPES_PER_PASS", shapes_per_pass)
    monkeypatch.setattr("nightload.operators.fleet.MAX_WINDOW_LIMIT", window_limit)
    report_df = extract_all(spark, landing, store)
    assert_rows(
        landing.read("sales").select("service_id", "sync_id", "day", "n"),
        *[
            ("east", 0, "2021-01-04", 4),
            ("east", 0, "2021-01-05", 5),
            ("east", 0, "2021-01-05", 5),
        ],
        *[("west", 1, "2021-01-03", None), ("west", 1, "2021-01-04", None)],
        *[("top", 2, "2021-01-05", 5)] * 2,
    )
    assert_rows(landing.read("tags"), ("east", 0, 5))
    assert_rows(
        report_df.select("service_id", "entry_no", "status", "landed_rows"),
        ("east", 1, "extracted", 3),
        ("east", 2, "repeated table", 0),
        ("east", 3, "extracted", 1),
        ("west", 1, "extracted", 2),
        ("west", 3, "failing entry", 0),
        ("west", 4, "unknown table", 0),
        ("west", 5, "no table", 0),
        ("top", 1, "extracted", 2),
        ("top", 2, "invalid entry", 0),
        ("sly", 1, "invalid entry", 0),
        ("sly", 2, "invalid entry", 0),
        ("lost", 1, "no local date", 0),
        ("cut", 0, "unreadable manifest", 0),
    )


def test_fleet_extract_syncs_without_purging_for_failed_entries(spark, landing, store):
    extract_all(spark, landing, store)
    stale_rows = [(service, None, "2021-01-04", -1) for service in ("east", "sly")]
    schema = "service_id STRING, sync_id BIGINT, day DATE, n INT"
    store.create("sales", make_df(spark, schema, *stale_rows))
    run_sync(landing, store, [replace(POS_ITEMS, name="sales", date_columns=("day",))])
    synced_df = (
        store.read("sales")
        .filter("service_id IN ('east', 'sly')")
        .select("service_id", "n")
    )
    assert_rows(synced_df, ("east", 4), ("east", 5), ("east", 5), ("sly", -1))


@pytest.mark.parametrize(
    "entry",
    [
        {"filter": "CAST(code AS INT) > 0"},
        {"join": "JOIN numbers ON numbers.n = CAST(tags.code AS INT)"},
    ],
    ids=["filter", "join"],
)
def test_malformed_row_does_not_fail_other_services_with_same_entry(
    spark, landing, entry
):
    # The unparseable code is synthetic test data.
    tags = [("a", "1"), ("b", "1"), ("c", "1"), ("c", "n/d"), (None, "1")]
    numbers = [(service, 1) for service in "abc"]
    inputs = {"tags": ("code STRING", tags), "numbers": ("n INT", numbers)}
    source_dfs = {
        name: make_df(spark, f"service_id STRING, {ddl}", *rows)
        for name, (ddl, rows) in inputs.items()
    }
    services_df, runs_df = make_services_and_runs(
        spark, dict.fromkeys("abc", entry | {"table": "tags"})
    )
    report_df = fleet.extract_fleet(
        services_df, runs_df, DataFrameSource(source_dfs), landing
    )
    assert_rows(
        report_df.select("service_id", "status", "landed_rows", "ownerless_rows"),
        *[
            ("a", "extracted", 1, 0),
            ("b", "extracted", 1, 0),
            ("c", "failing entry", 0, 0),
        ],
        (None, "rows without a service", 0, 1),
    )


def test_entries_differing_only_in_fields_share_one_query_shape(spark):
    entries = {name: {"table": "tags", "fields": name} for name in "abc"}
    assert (
        planned_entries(*make_services_and_runs(spark, entries))
        .select("shape")
        .distinct()
        .count()
        == 1
    )


def make_services_and_runs(spark, entries: dict[str, dict]):
    """Build services and runs DataFrames with one manifest entry and one run per service."""
    rows = (
        (service, i, manifest(entry))
        for i, (service, entry) in enumerate(entries.items())
    )
    services_df = make_df(
        spark, "service_id STRING, sync_id BIGINT, manifest STRING", *rows
    )
    date_exprs = ["localtimestamp() AS synced_at_utc", "DATE '2024-01-22' AS run_date"]
    return services_df.drop("sync_id"), services_df.selectExpr(
        "service_id", "sync_id", *date_exprs
    )


SOURCE_TABLES = {
    "pos_items": "FROM pos_items WHERE sync_id IS NULL",
    "articles": "FROM articles WHERE sync_id IS NULL",
    "article_keys": "FROM article_keys WHERE sync_id IS NULL",
    "ledger_balances": "FROM period_balances WHERE sync_id IS NULL AND table_name LIKE 'ledger%'",
    "stock_balances": "FROM period_balances WHERE sync_id IS NULL AND table_name LIKE 'stock%'",
    "ticket_headers": "FROM ticket_headers",
    "ticket_lines": "SELECT service_id FROM ticket_lines JOIN ticket_headers USING (ticket_id)",
}


def test_row_counts_match_one_sql_query_per_entry(spark, data_dir):
    connection = connect_duckdb(data_dir)
    services = connection.execute(
        f"""WITH {RUNS} SELECT service_id, any_value(manifest), arg_max(run_date, sync_id)
            FROM runs JOIN services USING (service_id)
            WHERE run_date IS NOT NULL AND json_valid(manifest) GROUP BY service_id"""
    ).fetchall()
    connection.execute("CREATE SCHEMA shop")
    for name, sql in SOURCE_TABLES.items():
        connection.execute(f"CREATE TABLE shop.{name} AS {sql}")
    connection.execute("USE shop")

    expected = {}
    for service, manifest_json, run_date in services:
        for entry in json.loads(manifest_json):
            name = entry["table"].strip().lower()
            if entry["active"].lower() == "true" and name in SOURCE_TABLES:
                condition = re.sub(
                    r"DATE\(\)", f"DATE '{run_date}'", entry["filter"] or "true"
                )
                (count,) = connection.execute(
                    f"""SELECT count(DISTINCT {name}.rowid) FROM {name} {entry["join"]}
                        WHERE service_id = ? AND ({condition})""",
                    [service],
                ).fetchone()
                expected.setdefault(
                    (service, name), min(count, int(entry["limit"] or count))
                )

    report_df = fleet_manifest_extract(spark, data_dir).filter("status = 'extracted'")
    assert sum(expected.values()) > 0
    assert to_multiset(report_df, "service_id", "table_name", "landed_rows") == Counter(
        (*entry, count) for entry, count in expected.items()
    )
