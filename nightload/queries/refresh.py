"""Queries that run each table refresh strategy in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.functions.policies import LOOKBACK_DAYS
from nightload.operators.purges import (
    preview_month_wrap,
    purge_children,
    purge_window,
    purge_years,
)
from nightload.operators.runs import CALL_KEYS, label_arrivals
from nightload.plans.tables import publish_groups, publish_upsert
from nightload.queries.common import (
    dated_runs,
    create_scratch_warehouse,
    get_pending_policies,
    get_settings_path,
)
from nightload.sources.dataset import Dataset
from nightload.sources.manifest import read_keys
from nightload.sources.scratch import Scratch
from nightload.specs import ARTICLE_KEYS, ARTICLES


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article master after applying each service's latest pending full refresh.

    An empty batch deletes all of its service's articles. Services without such a run are unchanged.
    """
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(data, [ARTICLES], copies=[])
    latest_runs = Scratch(spark).save(
        get_pending_policies(data)
        .filter("table_name = 'articles' AND mode = 'full'")
        .groupBy("service_id")
        .agg(F.expr("max(sync_id) AS sync_id"))
    )
    batch = data.landed("articles").join(latest_runs, CALL_KEYS, "left_semi")
    publish_groups(warehouse, "articles", latest_runs.select("service_id"), batch)
    return warehouse.read("articles")


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article keys after upserting all batches on the declared primary key.

    Keeps the latest run's row for each key. Nothing is purged or validated against the registry.
    """
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(data, [ARTICLE_KEYS], copies=[])
    merge_keys = [
        "service_id",
        *read_keys(spark, get_settings_path("primary_keys.json"))["article_keys"],
    ]
    order_by = ["sync_id", "key_code", "key_role"]
    publish_upsert(
        warehouse, "article_keys", data.landed("article_keys"), merge_keys, order_by
    )
    return warehouse.read("article_keys")


def window_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored articles neither created nor modified in their service's lookback window."""
    data = Dataset(spark, data_dir)
    windows = data.read("services").withColumnRenamed("num_days", "days")
    return purge_window(
        data.stored("articles").drop("sync_id"), windows, ARTICLES.date_columns
    )


def child_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored article keys whose article didn't change in the default lookback window."""
    data = Dataset(spark, data_dir)
    windows = data.read("services").withColumn("days", F.lit(LOOKBACK_DAYS))
    article_keys = data.stored("article_keys").drop("sync_id")
    articles = data.stored("articles")
    return purge_children(
        article_keys, articles, ARTICLES.key, windows, ARTICLES.date_columns
    )


def year_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ledger balances from before the previous year."""
    data = Dataset(spark, data_dir)
    return purge_years(
        _read_stored_balances(data, "ledger_balances"),
        data.read("services"),
        "period_year",
    )


def month_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored stock balances outside the last two months.

    Flags the rows that would also be purged if the range wrapped around the year boundary.
    """
    data = Dataset(spark, data_dir)
    balances = _read_stored_balances(data, "stock_balances")
    return preview_month_wrap(
        balances, data.read("services"), "period_year", "period_month"
    )


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each landed article by whether it falls within its run's lookback window."""
    data = Dataset(spark, data_dir)
    batch = data.landed("articles").select(
        *CALL_KEYS, "article_id", *ARTICLES.date_columns
    )
    return label_arrivals(batch, dated_runs(data), list(ARTICLES.date_columns))


def _read_stored_balances(data: Dataset, table_name: str) -> DataFrame:
    stored = data.stored("period_balances").filter(F.col("table_name") == table_name)
    return stored.drop("sync_id", "table_name")
