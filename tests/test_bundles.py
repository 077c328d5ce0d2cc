"""Runs landed together are bundled into shared files but validated individually."""

from pyspark.sql import functions as F

from nightload.operators.runs import MISMATCH
from nightload.plans import holds
from nightload.plans.submit import land_batches
from nightload.plans.sync import run_sync
from nightload.sources.layouts import BY_RUN
from nightload.specs import TableSpec
from tests.support import (
    assert_rows,
    list_data_files,
    make_df,
    land,
    open_refusals,
    seed_services,
)

SALES = "service_id STRING, sync_id BIGINT, n INT"
TABLE = TableSpec("sales")
SENT_ROWS = [(f"shop-{sync_id}", sync_id, 1) for sync_id in range(200)]
EXISTING_ROWS = [(shop, None, 0) for shop, *_ in SENT_ROWS]


def set_up_fleet(landing, store):
    seed_services(store, *({"service_id": shop} for shop, *_ in SENT_ROWS))
    store.create("sales", make_df(store.spark, SALES, *EXISTING_ROWS))
    land(landing, [(sync_id, shop, {"sales": "-1"}) for shop, sync_id, _ in SENT_ROWS])
    return make_df(store.spark, SALES, *SENT_ROWS)


def test_bundled_batches_use_few_files_and_latest_batch_per_run_is_used(
    spark, landing, store
):
    sales_df = set_up_fleet(landing, store)
    # The stale, missing, modified and unregistered batches are synthetic test data.
    landing.put("sales", 3, make_df(spark, SALES, ("shop-3", 3, 8)), BY_RUN)
    stale_df = sales_df.filter("sync_id > 0").withColumn("n", F.lit(9))
    landing.put_runs(
        "sales", stale_df.union(make_df(spark, SALES, ("x", 999, 1))), sales_df.limit(0)
    )
    land_batches(
        landing, TABLE, sales_df.filter("sync_id > 1"), sales_df.filter("sync_id > 0")
    )
    landing.put("sales", 2, make_df(spark, SALES, ("shop-2", 2, 7)), BY_RUN)
    assert len(list_data_files(landing.location("sales"))) < 20
    assert_rows(landing.read("sales"), ("shop-2", 2, 7), *SENT_ROWS[3:], ("x", 999, 1))
    assert_rows(landing.read_loads("sales", [1, 2, 3]), ("shop-2", 2, 7), SENT_ROWS[3])

    run_sync(landing, store)
    assert_rows(store.read("sales"), EXISTING_ROWS[0], EXISTING_ROWS[2], *SENT_ROWS[3:])
    assert_rows(store.read("sales_quarantine"), ("x", 999, 1, MISMATCH))
    assert_rows(
        open_refusals(store),
        ("shop-0", 0, holds.BATCH_MISSING + "sales"),
        ("shop-2", 2, holds.CONTENT_MISMATCH + "sales"),
        ("x", 999, MISMATCH),
    )


def test_bundles_preserve_source_column_types(landing, store):
    sales_df = set_up_fleet(landing, store)
    for remainder, expr in enumerate(["n", "n + 3000000000", "string(n)"]):
        batches_df = sales_df.filter(f"sync_id % 3 = {remainder}").withColumn(
            "n", F.expr(expr)
        )
        land_batches(landing, TABLE, batches_df, batches_df)
    assert len(list_data_files(landing.location("sales"))) < 20

    run_sync(landing, store)
    widened_rows = [(shop, sync_id, 3000000001) for shop, sync_id, _ in SENT_ROWS[1::3]]
    assert_rows(
        store.read("sales"), *SENT_ROWS[::3], *widened_rows, *EXISTING_ROWS[2::3]
    )
    reason = f"{holds.HELD_PREFIX}sales.n is stored as bigint but arrives as string"
    assert_rows(
        open_refusals(store),
        *((shop, sync_id, reason) for shop, sync_id, _ in SENT_ROWS[2::3]),
    )
