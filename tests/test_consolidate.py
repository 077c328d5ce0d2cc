"""Tests for consolidation when data is heavily skewed across shops."""

from dataclasses import replace

from nightload.plans import consolidate as plan
from tests.support import assert_rows, make_df, table


def test_skewed_shop_is_written_by_multiple_tasks(spark, store, monkeypatch):
    monkeypatch.setattr(plan, "BY_TARGET", replace(plan.BY_TARGET, task_rows=100))
    rows = [*(("large", n) for n in range(2000)), ("small", 1), ("small", 1)]
    sales_df = make_df(spark, "service_id STRING, n INT", *rows, (None, 0))
    service_rows = (
        {"service_id": shop, "merge_target": shop} for shop in ("large", "small")
    )
    stores_df = table(spark, "stores", {"service_id": "large", "store": "L"})
    plan.consolidate(
        sales_df, table(spark, "services", *service_rows), stores_df, store, "t"
    )

    assert_rows(store.read("t").select("service_id", "n"), *rows)
    assert_rows(
        plan.read_target(store, "t", "large").groupBy("store").count(), ("L", 2000)
    )
    rows_per_file_df = store.read_tagged("t").groupBy("_metadata.file_path").count()
    assert max(row["count"] for row in rows_per_file_df.collect()) < 600
