"""Sales reports over POS rows and sales documents.

Facts are pre-aggregated before being joined to the per-service settings, so the joins shuffle one
row per service and day rather than one per sale, and very large shops don't cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.functions.totals import total
from nightload.functions.workdays import DateRange
from nightload.operators.calendars import service_weeks, with_previous_working_days
from nightload.operators.chains import with_chain
from nightload.operators.codes import with_labels
from nightload.operators.service_dates import get_date_override, with_service_date
from nightload.sources.store import TableStore

NOT_CANCELLED = "doc_status IS DISTINCT FROM 'C'"
UNPAID = "doc_status = 'P'"
UNGROUPED = "ungrouped"


def ticket_totals(tickets: DataFrame, *keys: str) -> DataFrame:
    """Count ``tickets`` and sum ``net_amount`` per group."""
    return tickets.groupBy(*keys).agg(
        F.expr("count(*) AS tickets"), total("net_amount").alias("net_amount")
    )


def item_totals(items: DataFrame, *keys: str) -> DataFrame:
    """Count ``item_rows`` and sum ``amount`` per group."""
    return items.groupBy(*keys).agg(
        F.expr("count(*) AS item_rows"), total("amount").alias("amount")
    )


def day_report(warehouse: TableStore, synced: DataFrame) -> DataFrame:
    """Return each service's ticket totals on its sync date. Can be registered as a report."""
    return _ticket_totals_since("sync_date", warehouse.read("ticket_headers"), synced)


def month_to_date_report(warehouse: TableStore, synced: DataFrame) -> DataFrame:
    """Return each service's month-to-date ticket totals as of its sync date.

    Can be registered as a report.
    """
    return _ticket_totals_since(
        "trunc(sync_date, 'month')", warehouse.read("ticket_headers"), synced
    )


def business_date_report(warehouse: TableStore, synced: DataFrame) -> DataFrame:
    """Return each service's current business date. Can be registered as a report."""
    return with_service_date(synced).select("service_id", "sync_date", "service_date")


def _ticket_totals_since(
    start_date_expr: str, tickets: DataFrame, services: DataFrame
) -> DataFrame:
    daily = ticket_totals(tickets, "service_id", "sale_date").withColumnRenamed(
        "service_id", "id"
    )
    join_condition = F.expr(
        f"service_id = id AND sale_date BETWEEN {start_date_expr} AND sync_date"
    )
    return (
        services.join(daily, join_condition, "left")
        .groupBy("service_id", "sync_date")
        .agg(
            total("tickets", "bigint").alias("tickets"),
            total("net_amount").alias("net_amount"),
        )
    )


def daily_sales(items: DataFrame, code_map: DataFrame) -> DataFrame:
    """Aggregate rows, quantity, amount and distinct checks per service, day and category label."""
    label = F.expr("coalesce(label1, 'unmapped') AS category_label")
    return (
        with_labels(items, "category", code_map, "category")
        .groupBy("service_id", "sale_date", label)
        .agg(
            F.expr("count(*) AS item_rows"),
            total("quantity", "bigint").alias("quantity"),
            total("amount").alias("amount"),
            F.expr("count(DISTINCT check_no) AS checks"),
        )
    )


def compare_working_days(
    items: DataFrame, services: DataFrame, calendar: DateRange
) -> DataFrame:
    """Return revenue on the two working days before each service's sync date, and their ratio."""
    working_days = with_previous_working_days(
        service_weeks(services), "default_anchor", calendar
    )
    days = working_days.selectExpr(
        "service_id", "yesterday", "day_before_yesterday AS day_before"
    )
    daily = item_totals(items, "service_id", "sale_date").withColumnRenamed(
        "service_id", "id"
    )
    amounts = [
        F.when(
            F.isnotnull(day), total(F.expr(f"if(sale_date = {day}, amount, NULL)"))
        ).alias(f"{day}_amount")
        for day in ("yesterday", "day_before")
    ]
    return (
        days.join(
            daily,
            F.expr("service_id = id AND sale_date IN (yesterday, day_before)"),
            "left",
        )
        .groupBy(*days.columns)
        .agg(*amounts)
        .selectExpr(
            "*",
            "try_divide(double(yesterday_amount), day_before_amount) AS change_ratio",
        )
    )


def period_totals(tickets: DataFrame, services: DataFrame) -> DataFrame:
    """Sum net sales for month to date, last month, year to date and last year.

    Periods are relative to each service's business date.
    """
    periods = {
        "month_to_date": "sale_date BETWEEN trunc(as_of, 'month') AND as_of",
        "last_month": "trunc(sale_date, 'month') = add_months(trunc(as_of, 'month'), -1)",
        "year_to_date": "sale_date BETWEEN trunc(as_of, 'year') AND as_of",
        "last_year": "year(sale_date) = year(as_of) - 1",
    }
    daily = tickets.groupBy("service_id", "sale_date").agg(
        F.expr(f"sum(net_amount) FILTER (WHERE {NOT_CANCELLED}) AS amount")
    )
    as_of_df = (
        with_service_date(services)
        .selectExpr("service_id", "service_date AS as_of")
        .dropna()
    )
    return (
        daily.join(as_of_df, "service_id")
        .groupBy("service_id", "as_of")
        .agg(
            *(
                total(F.expr(f"if({c}, amount, NULL)")).alias(name)
                for name, c in periods.items()
            )
        )
    )


def monthly_rollup(
    tickets: DataFrame, services: DataFrame, stores: DataFrame
) -> DataFrame:
    """Roll up ticket totals by month and service, by month and chain, by month, and overall."""
    valid_tickets = tickets.filter(
        f"sale_date IS NOT NULL AND {NOT_CANCELLED}"
    ).withColumn("sale_month", F.trunc("sale_date", "month"))
    grain = """CASE WHEN grouping(service_id) = 0 THEN 'service'
                    WHEN grouping(group_name) = 0 THEN 'group'
                    WHEN grouping(sale_month) = 0 THEN 'month'
                    ELSE 'total' END AS grain"""
    levels = ["sale_month", "group_name", "service_id"]
    return (
        with_chain(
            ticket_totals(valid_tickets, "sale_month", "service_id"), services, stores
        )
        .fillna({"group_name": UNGROUPED})
        .rollup(*levels)
        .agg(
            F.expr(grain),
            F.expr("sum(tickets) AS tickets"),
            total("net_amount").alias("net_amount"),
            F.expr("count(DISTINCT service_id) AS services"),
        )
        .select("grain", *levels, "tickets", "net_amount", "services")
    )


def receivables_aging(tickets: DataFrame, services: DataFrame) -> DataFrame:
    """Bucket each service's unpaid tickets by age, as of its aging date override or sync date."""
    daily = (
        tickets.filter(UNPAID)
        .groupBy("service_id", "sale_date")
        .agg(
            F.expr("count(*) AS tickets"),
            F.expr("sum(coalesce(net_amount, 0) + coalesce(tax_amount, 0)) AS amount"),
        )
    )
    as_of = F.coalesce(get_date_override("agingDate"), "sync_date").alias("aging_date")
    age = "datediff(aging_date, sale_date)"
    band = f"""CASE WHEN sale_date IS NULL THEN 'undated' WHEN {age} < 0 THEN 'future'
                    WHEN {age} <= 30 THEN '0-30' WHEN {age} <= 60 THEN '31-60'
                    WHEN {age} <= 90 THEN '61-90' ELSE '91+' END AS age_band"""
    return (
        daily.join(services.select("service_id", as_of).dropna(), "service_id")
        .groupBy("service_id", F.expr(band), "aging_date")
        .agg(F.expr("sum(tickets) AS tickets"), total("amount").alias("open_amount"))
    )


def best_sellers(
    lines: DataFrame, headers: DataFrame, articles: DataFrame, places: int = 10
) -> DataFrame:
    """Return each service's top articles by net sales, with names from the latest master record."""
    article_keys = ["service_id", "article_id"]
    article_sales = (
        lines.filter("article_id IS NOT NULL")
        .join(
            headers.filter(NOT_CANCELLED).select("ticket_id", "service_id"), "ticket_id"
        )
        .groupBy(*article_keys)
        .agg(
            total("units", "decimal(28,5)").alias("units"),
            total("net_amount").alias("net_amount"),
        )
    )
    # A constant rank limit lets Spark keep only each task's top rows per service before shuffling.
    rank_window = Window.partitionBy("service_id").orderBy(
        F.desc("net_amount"), "article_id"
    )
    top_articles = article_sales.withColumn(
        "sales_rank", F.row_number().over(rank_window)
    ).filter(f"sales_rank <= {places:d}")
    latest_names = articles.groupBy(*article_keys).agg(
        F.expr("max(struct(modified_at, article_name)).article_name AS article_name")
    )
    return top_articles.join(latest_names, article_keys, "left").select(
        "service_id", "sales_rank", "article_id", "article_name", "units", "net_amount"
    )
