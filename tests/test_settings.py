"""Tests for changing service settings after setup."""

import pytest

from nightload.plans.settings import change_settings
from nightload.plans.setup import install
from nightload.plans.sync import run_sync
from tests.support import assert_rows, list_data_files, items, land, table

SETTINGS_COLUMNS = [
    "service_id",
    "timezone",
    "service_day",
    "business_days",
    "date_overrides",
]


def make_date_override(tag: str, iso_date: str | None) -> dict:
    return {"tag": tag, "custom_date": iso_date and f"{iso_date}T00:00:00"}


def test_settings_changes_update_named_dates_and_added_service_syncs(
    spark, landing, store
):
    base_settings = {
        "sync_date": "2024-01-22",
        "service_day": "today",
        "timezone": "UTC",
    }
    initial_overrides = [
        make_date_override("SERVICEDATE ", "2020-01-01"),
        make_date_override("agingDate", "2020-02-02"),
    ]
    services = [
        base_settings | {"service_id": service_id, "date_overrides": initial_overrides}
        for service_id in "abc"
    ]
    install(store, {"services": table(spark, "services", *services)})
    saturday_override = [{"weekday": 6, "is_business": True}]
    requests = [
        {
            "service_id": "a",
            "timezone": " ",
            "date_overrides": [make_date_override("serviceDate", "2024-05-05")],
        },
        {
            "service_id": "b",
            "business_days": saturday_override,
            "date_overrides": [make_date_override("serviceDate", None)],
        },
        {"service_id": "c", "timezone": "Nowhere", "business_days": saturday_override},
        *[{"service_id": "new", "timezone": " +02:00"}] * 2,
        *[{"service_id": "twice", "service_day": day} for day in ("today", "tomorrow")],
    ]
    requests_df = table(spark, "services", *requests).select(*SETTINGS_COLUMNS)

    expected_outcomes = {
        "a": "updated",
        "b": "updated",
        "c": "refused",
        "new": "added",
        "twice": "refused",
    }
    assert_rows(change_settings(store, requests_df), *expected_outcomes.items())
    assert_rows(
        store.read("services").select(*SETTINGS_COLUMNS[:3]),
        *((service_id, "UTC", "today") for service_id in "abc"),
        ("new", "+02:00", "today"),
    )
    named_dates_pivot = (
        store.read("named_dates")
        .groupBy("service_id")
        .pivot("tag", ["service date", "yesterday"])
    )
    assert_rows(
        named_dates_pivot.agg({"named_date": "max"}),
        ("a", "2024-05-05", "2024-01-19"),
        ("b", "2024-01-22", "2024-01-20"),
        ("c", "2020-01-01", "2024-01-19"),
        ("new", None, None),
    )
    assert store.read("date_overrides").filter("tag = 'agingDate'").count() == 3
    assert (
        store.read("business_days").filter("service_id = 'b' AND is_business").count()
        == 6
    )

    files_before = list_data_files(store.root)
    change_settings(store, requests_df)
    assert list_data_files(store.root) == files_before
    with pytest.raises(ValueError, match="last_sync_id"):
        change_settings(store, store.read("services"))

    land(
        landing,
        [(1, "new", {"pos_items": "-1"})],
        pos_items=items(spark, ("new", 1, None)),
    )
    run_sync(landing, store)
    assert_rows(
        store.read("load_history"),
        ("landing/new/1/pos_items-1.csv", "2021-01-04 22:00:00", None),
    )
    service_date_df = store.read("named_dates").filter(
        "service_id = 'new' AND tag = 'service date'"
    )
    assert_rows(service_date_df.select("named_date"), ("2021-01-05",))
