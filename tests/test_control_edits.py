"""Control tables enforce their primary keys during setup and edits."""

import pytest

from nightload.plans.control_edits import edit_control_table
from nightload.plans.setup import install
from nightload.sources.store import TableStore
from tests.support import assert_rows, list_data_files, make_df


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    codes = [
        (3, "Unit", "Pza", "piece", 1),
        (7, "unit", "PZA ", "pc", 2),
        (5, "unit", "kg", "", 3),
    ]
    seed_data = {
        "services": (
            "service_id STRING, last_sync_id STRING",
            ("a", "9"),
            *[("a", "10")] * 2,
        ),
        "stores": (
            "service_id STRING, store STRING, service_day STRING",
            ("a", "old", None),
        ),
        "code_map": (
            "map_id INT, kind STRING, code STRING, label1 STRING, sort_order INT",
            *codes,
        ),
    }
    install(
        store,
        {
            name: make_df(spark, *schema_and_rows)
            for name, schema_and_rows in seed_data.items()
        },
    )
    return store


def test_setup_deduplicates_services(warehouse):
    assert_rows(
        warehouse.read("services").select("service_id", "last_sync_id"), ("a", 10)
    )
    quarantined_df = warehouse.read("services_quarantine").select(
        "last_sync_id", "reason"
    )
    assert_rows(quarantined_df, ("9", "repeated key"), ("10", "repeated key"))


def test_stores_upsert_is_idempotent(spark, warehouse):
    outcomes = [
        ("a", "new", "updated"),
        ("a", "newer", "repeated key"),
        ("a", None, "invalid"),
    ]
    outcomes += [
        ("A", "other", "added"),
        ("b", "eleven long", "invalid"),
        (None, "x", "invalid"),
    ]
    requests_df = make_df(
        spark, "service_id STRING, store STRING", *(o[:2] for o in outcomes * 2)
    )
    assert_rows(edit_control_table(warehouse, "stores", requests_df), *outcomes)
    files_before = list_data_files(warehouse.root)
    edit_control_table(warehouse, "stores", requests_df)
    assert list_data_files(warehouse.root) == files_before
    assert warehouse.read("stores_requests_quarantine").count() == 4

    timezone_outcomes = [
        ("a", "UTC", "updated"),
        ("A", "Nowhere", "invalid"),
        ("c", "UTC", "invalid"),
    ]
    requests_df = make_df(
        spark, "service_id STRING, timezone STRING", *(o[:2] for o in timezone_outcomes)
    )
    assert_rows(
        edit_control_table(warehouse, "stores", requests_df), *timezone_outcomes
    )
    stores_df = warehouse.read("stores").select(
        "service_id", "store", "service_day", "timezone"
    )
    assert_rows(stores_df, ("a", "new", None, "UTC"), ("A", "other", "today", None))


def test_code_map_upsert_matches_normalized_keys_and_assigns_sequential_ids(
    spark, warehouse
):
    outcomes = [("UNIT", "pzá", "each", "updated"), ("UNIT", "box", "b", "added")]
    outcomes += [("UNIT", "Box", "c", "repeated key"), ("UNIT", "Tin", "t", "added")]
    requests_df = make_df(
        spark, "kind STRING, code STRING, label1 STRING", *(o[:3] for o in outcomes)
    )
    assert_rows(edit_control_table(warehouse, "code_map", requests_df), *outcomes)
    assert_rows(
        warehouse.read("code_map").select(
            "map_id", "code", "label1", "sort_order", "applied"
        ),
        *[(3, "Pza", "each", 1, 0), (7, "PZA ", "each", 2, 0), (5, "kg", "", 3, 0)],
        *[(8, "Tin", "t", None, 0), (9, "box", "b", None, 0)],
    )


def test_rejects_edits_to_state_columns(spark, warehouse):
    with pytest.raises(ValueError, match="last_sync_id"):
        edit_control_table(
            warehouse, "stores", make_df(spark, "service_id STRING, last_sync_id INT")
        )
