"""Tests for typed tables and warehouse installation."""

from datetime import UTC, datetime, timedelta
from nightload.plans.setup import install
from nightload.sources.catalog import list_base_tables
from tests.support import assert_rows, list_data_files, make_df, table


def test_install_applies_defaults_and_length_limits_and_is_idempotent(spark, store):
    padded_company = "0123456789   "
    companies = [("a", padded_company), ("b", "x" * 11)]
    settings = {
        "services": make_df(spark, "service_id STRING, company STRING", *companies),
        "stores": table(
            spark, "stores", {"service_id": "a", "store": "1", "service_day": None}
        ),
        "code_map": make_df(spark, "kind STRING, code STRING", ("unit", "kg")),
    }
    install(store, settings)

    services_df = store.read("services").select("service_id", "company", "service_day")
    assert_rows(services_df, ("a", padded_company, "today"))
    assert_rows(
        store.read("services_quarantine").drop("company"), ("b", "company", "too long")
    )
    assert_rows(store.read("stores").select("service_day"), (None,))
    applied, changed_at = store.read("code_map").select("applied", "changed_at").first()
    assert applied == 0
    assert abs(datetime.now(UTC) - changed_at.replace(tzinfo=UTC)) < timedelta(
        minutes=10
    )
    assert store.read("business_days").filter("is_business").count() == 5
    assert {"audit_log", "date_overrides", "named_dates", "named_months"} <= set(
        store.tables()
    )

    files_before = list_data_files(store.root)
    install(store, {"services": make_df(spark, "service_id STRING", ("other",))})
    assert list_data_files(store.root) == files_before


def test_list_base_tables_excludes_views(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA shops LOCATION '{tmp_path}'")
    spark.sql("CREATE TABLE shops.items (n INT) USING parquet")
    spark.sql("CREATE VIEW shops.totals AS SELECT sum(n) AS n FROM shops.items")
    spark.range(1).createOrReplaceTempView("items")
    spark.range(1).createOrReplaceTempView("draft")
    assert list_base_tables(spark, "shops") == ["items"]
