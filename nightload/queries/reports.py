"""Business reports built from the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from nightload.plans import reporting_dates
from nightload.queries.common import CALENDAR_SPAN, preview_synced_table
from nightload.reports import histories, sales
from nightload.sources.dataset import Dataset
from nightload.sources.scratch import Scratch
from nightload.specs import PERIOD_BALANCES, POS_ITEMS

MORNING_REPORT = """
    WITH days AS (
        SELECT service_id, sync_date(service_id) AS loaded_on,
               service_date(service_id) AS business_date, tag,
               relative_date(service_id, tag, NULL) AS sale_date
        FROM {services} LATERAL VIEW explode(array('yesterday', 'day before yesterday')) AS tag),
    totals AS (
        SELECT service_id, sale_date, count(*) AS tickets, sum(net_amount) AS net_amount
        FROM {tickets} GROUP BY ALL)
    SELECT service_id, loaded_on, business_date, tag, sale_date,
           coalesce(tickets, 0) AS tickets, coalesce(net_amount, 0) AS net_amount
    FROM days LEFT JOIN totals USING (service_id, sale_date)
"""


def daily_sales_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store, date and category after applying pending runs."""
    dataset = Dataset(spark, data_dir)
    warehouse = Scratch(spark).store("warehouse")
    report = sales.daily_sales(
        preview_synced_table(dataset, POS_ITEMS), dataset.read("code_map")
    )
    warehouse.replace("daily_sales", report)
    return warehouse.read("daily_sales")


def business_day_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's revenue on its last two business days."""
    dataset = Dataset(spark, data_dir)
    return sales.compare_working_days(
        dataset.stored("pos_items"), dataset.read("services"), CALENDAR_SPAN
    )


def period_to_date_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's month-to-date, year-to-date, prior-month and prior-year sales."""
    dataset = Dataset(spark, data_dir)
    return sales.period_totals(dataset.read("ticket_headers"), dataset.read("services"))


def monthly_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly ticket totals by store, by chain and across all stores."""
    dataset = Dataset(spark, data_dir)
    tickets = dataset.read("ticket_headers")
    return sales.monthly_rollup(
        tickets, dataset.read("services"), dataset.read("stores")
    )


def ticket_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each store's unpaid tickets by aging bucket."""
    dataset = Dataset(spark, data_dir)
    return sales.receivables_aging(
        dataset.read("ticket_headers"), dataset.read("services")
    )


def top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's ten best-selling articles."""
    dataset = Dataset(spark, data_dir)
    lines = dataset.read("ticket_lines")
    headers = dataset.read("ticket_headers")
    return sales.best_sellers(lines, headers, dataset.stored("articles"))


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly closing balances after applying pending runs."""
    balances = preview_synced_table(Dataset(spark, data_dir), PERIOD_BALANCES)
    return histories.closing_balances(balances, CALENDAR_SPAN)


def article_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each article's price history from its stored and landed versions."""
    return histories.price_history(Dataset(spark, data_dir).read("articles"))


def morning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each store's tickets for its last two business days using Spark SQL."""
    dataset = Dataset(spark, data_dir)
    services = dataset.read("services")
    reporting_dates.register_sync_dates(services, dataset.read("load_history"))
    reporting_dates.register_service_dates(services)
    reporting_dates.register_relative_dates(services, CALENDAR_SPAN)
    return spark.sql(
        MORNING_REPORT, services=services, tickets=dataset.read("ticket_headers")
    )
