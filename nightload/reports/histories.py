"""Time series reconstructed from refreshed tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.functions.totals import MONEY_TYPE, total
from nightload.functions.workdays import DateRange
from nightload.operators.ordered import BLOCK_ROWS, KeyWindows


def closing_balances(balances: DataFrame, calendar: DateRange) -> DataFrame:
    """Compute each account's monthly movement and closing balance, filling gaps between months.

    Movements are aggregated by month first, so a window partition has at most one row per month
    of the calendar.
    """
    account_keys = ["service_id", "table_name", "account_id"]
    first_year, last_year = (day.year for day in calendar)
    window = Window.partitionBy(*account_keys).orderBy("month_no")
    monthly_df = (
        balances.filter(f"period_year BETWEEN {first_year} AND {last_year}")
        .filter("period_month BETWEEN 1 AND 12")
        .groupBy(
            *account_keys, F.expr("period_year * 12 + period_month - 1 AS month_no")
        )
        .agg(total("amount").alias("moved"))
        .withColumns(
            {
                "closing": F.sum("moved").over(window),
                "next_no": F.lead("month_no").over(window),
            }
        )
    )
    months_to_fill = F.expr("sequence(month_no, coalesce(next_no - 1, month_no))")
    return monthly_df.withColumn("shown_no", F.explode(months_to_fill)).selectExpr(
        *account_keys,
        "int(shown_no div 12) AS period_year",
        "shown_no % 12 + 1 AS period_month",
        f"CAST(if(shown_no = month_no, moved, 0) AS {MONEY_TYPE}) AS movement",
        "closing AS closing_balance",
    )


def price_history(articles: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build each article's price history (SCD Type 2), with ``valid_from`` and ``valid_to``.

    ``articles`` contains every version ever delivered. Versions with the same timestamp are
    deduplicated, keeping the one from the latest run.
    """
    article_keys = ["service_id", "article_id"]
    prices = (
        articles.withColumn("valid_from", F.coalesce("modified_at", "created_at"))
        .filter("valid_from IS NOT NULL")
        .groupBy(*article_keys, "valid_from")
        .agg(F.expr("struct(max(struct(sync_id, list_price)).list_price) AS price"))
    )
    windows = KeyWindows(articles, article_keys, block_rows)
    order_by = ["valid_from"]
    # The price is wrapped in a struct to distinguish a null price from a missing previous row.
    changes = windows.slide(
        prices, order_by, 1, lambda window: {"earlier": F.lag("price").over(window)}
    ).filter("price IS DISTINCT FROM earlier")
    versions = windows.slide(
        changes,
        order_by,
        1,
        lambda window: {"valid_to": F.lead("valid_from").over(window)},
    )
    return windows.number(versions, order_by, "version_no").selectExpr(
        *article_keys,
        "int(version_no) AS version_no",
        "price.list_price",
        "valid_from",
        "valid_to",
    )
