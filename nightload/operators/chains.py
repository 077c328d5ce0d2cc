"""Enrich rows with store and retail chain attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.functions.text import trim_to_null


def with_chain(rows: DataFrame, services: DataFrame, stores: DataFrame) -> DataFrame:
    """Prepend the ``merge_target``, ``group_name`` and ``store`` columns.

    The store's group takes precedence over the service's, and blank values become null. The lookup
    tables are joined separately because Spark knows their sizes but not the size of their join.
    """
    service_lookup = services.select(
        "service_id",
        trim_to_null("merge_target").alias("merge_target"),
        trim_to_null("group_name").alias("_own_group"),
    )
    store_lookup = stores.select(
        "service_id", "store", trim_to_null("group_name").alias("_store_group")
    )
    group_name = F.expr("coalesce(_store_group, _own_group) AS group_name")
    joined = rows.join(service_lookup, "service_id", "left").join(
        store_lookup, "service_id", "left"
    )
    return joined.select("merge_target", group_name, "store", *rows.columns)
