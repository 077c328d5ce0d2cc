"""Spark catalog helpers for listing base tables and querying a store with SQL."""

from pyspark.sql import SparkSession

from nightload.sources.store import TableStore


def list_base_tables(spark: SparkSession, schema: str) -> list[str]:
    """List a schema's table names, excluding views. Only base tables can be purged."""
    tables = spark.sql("SHOW TABLES IN IDENTIFIER(?)", [schema]).collect()
    views = spark.sql("SHOW VIEWS IN IDENTIFIER(?)", [schema]).collect()
    persistent_names = {table.tableName for table in tables if not table.isTemporary}
    return sorted(
        persistent_names - {view.viewName for view in views if not view.isTemporary}
    )


def create_views(store: TableStore) -> None:
    """Register the current state of each of the store's tables as a temp view of the same name."""
    for name in store.tables():
        store.read(name).createOrReplaceTempView(name)
