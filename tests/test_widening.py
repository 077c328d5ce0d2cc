"""Tests for source column type changes: widen when lossless, otherwise hold the service's runs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from nightload.operators.refresh import NOT_LISTED
from nightload.plans.holds import EARLIER_RUN_HELD, HELD_PREFIX
from nightload.plans.submit import land_batches
from nightload.plans.sync import run_sync
from nightload.plans.tables import misfits_of, publish_upsert
from nightload.sources.layouts import Layout
from nightload.sources.widening import SchemaConflictError, find_common_type
from nightload.specs import POS_ITEMS
from tests.support import (
    assert_rows,
    list_data_files,
    make_df,
    land,
    open_refusals,
    seed_services,
    read_service_states,
)

ITEMS_SCHEMA = "service_id STRING, sync_id BIGINT, sale_date DATE, quantity INT, amount DECIMAL(18,2)"


@pytest.mark.parametrize(
    ("one", "other", "common"),
    [
        ("tinyint", "bigint", "bigint"),
        ("decimal(18,2)", "decimal(22,4)", "decimal(22,4)"),
        ("decimal(18,2)", "decimal(6,4)", "decimal(20,4)"),
        ("decimal(38,0)", "decimal(3,1)", None),
        ("int", "decimal(20,0)", None),
        ("bigint", "double", None),
        ("date", "string", None),
    ],
)
def test_only_integer_and_decimal_types_can_be_widened(spark, one, other, common):
    for pair in ((one, other), (other, one)):
        assert find_common_type(*map(DataType.fromDDL, pair)) == (
            common and DataType.fromDDL(common)
        )


def test_wider_types_load_and_schema_conflicts_hold_only_affected_service(
    spark, landing, store
):
    overrides_by_shop = {
        "usual": {},
        "wider": {"quantity": "3000000000", "amount": "CAST(1.0001 AS DECIMAL(22,4))"},
        "narrower": {"quantity": "2Y"},
        "text": {"sale_date": "'2021-01-04'", "amount": "CAST(1 AS DECIMAL(30,9))"},
        "unlisted": {"sale_date": "'soon'"},
        "undated": {},
    }
    seed_services(store, *({"service_id": shop} for shop in overrides_by_shop))
    existing_df = make_df(
        spark, ITEMS_SCHEMA, ("usual", None, "2020-06-01", 7, "1234567890123456.78")
    )
    store.create("pos_items", existing_df, POS_ITEMS.layout)
    files_before = list_data_files(store.location("pos_items"))
    policies = {"pos_items": "5"}
    runs = [
        (sync_id, shop, {} if shop == "unlisted" else policies)
        for sync_id, shop in enumerate(overrides_by_shop)
    ]
    land(landing, [*runs, (9, "text", {})])
    for sync_id, (shop, overrides) in enumerate(overrides_by_shop.items()):
        batch_df = make_df(spark, ITEMS_SCHEMA, (shop, sync_id, "2021-01-04", 1, "1"))
        batch_df = batch_df.withColumns(
            {name: F.expr(expr) for name, expr in overrides.items()}
        )
        batch_df = batch_df.drop("sale_date") if shop == "undated" else batch_df
        land_batches(landing, POS_ITEMS, batch_df, batch_df)

    run_sync(landing, store, [POS_ITEMS])
    assert_rows(
        store.read("pos_items")
        .filter("quantity < 4000000000")
        .drop("sync_id", "sale_date"),
        ("usual", 7, "1234567890123456.7800"),
        ("usual", 1, "1.0000"),
        ("wider", 3000000000, "1.0001"),
        ("narrower", 2, "1.0000"),
    )
    assert files_before < list_data_files(store.location("pos_items"))
    applied_runs = ("usual", 0), ("wider", 1), ("narrower", 2), ("unlisted", 4)
    assert_rows(read_service_states(store).dropna(), *applied_runs)
    assert_rows(
        open_refusals(store),
        (
            "text",
            3,
            f"{HELD_PREFIX}pos_items.sale_date is stored as date but arrives as string",
        ),
        ("text", 9, EARLIER_RUN_HELD),
        ("undated", 5, f"{HELD_PREFIX}pos_items arrives without sale_date"),
    )
    expected_json = '{"sale_date":"soon","quantity":1,"amount":1.00}'
    assert_rows(
        store.read(misfits_of("pos_items")), ("unlisted", 4, expected_json, NOT_LISTED)
    )


def test_hash_partition_key_accepts_narrower_type_but_cannot_be_widened(spark, store):
    store.create("t", spark.range(20).selectExpr("id", "0 AS n"), Layout.hashed("id"))
    publish_upsert(
        store, "t", make_df(spark, "id INT, n BIGINT", (3, 2**40)), ["id"], []
    )
    assert_rows(store.read("t"), *((i, 2**40 if i == 3 else 0) for i in range(20)))

    store.create("narrow", make_df(spark, "id INT", (1,)), Layout.hashed("id"))
    with pytest.raises(SchemaConflictError):
        store.append("narrow", spark.range(1))
