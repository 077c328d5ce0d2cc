"""Forecast daily revenue per shop, as a baseline for validating a re-sent window.

Revenue has weekly seasonality. The model multiplies a shop's level by fleet-wide weekday factors,
and gives more weight to the shop's own weekday means as its history grows. Fitting takes two
aggregations, and the model is a table with seven rows per shop, so both scale with the fleet.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.functions.policies import LOOKBACK_DAYS
from nightload.functions.totals import total

# Weight of the fleet-wide prior, as an equivalent number of observations per shop and weekday.
FLEET_WEIGHT = 12
# Cap on the ratio of daily revenue to the shop's mean when fitting the weekday factors.
MAX_RATIO = 10


def daily_revenue(
    items: DataFrame, services: DataFrame, look_back_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute ``actual_amount`` per service and day, up to the service's sync date.

    Days that the next run may still change are flagged ``recent``; exclude them from training.
    """
    return (
        items.groupBy("service_id", "sale_date")
        .agg(total("amount").alias("actual_amount"))
        .join(services.select("service_id", "sync_date"), "service_id")
        .filter("sale_date <= sync_date")
        .selectExpr(
            "* EXCEPT (sync_date)",
            f"sale_date >= sync_date - {look_back_days} AS recent",
        )
    )


def fit_revenue_model(daily_df: DataFrame) -> DataFrame:
    """Fit the ``expected`` amount for all seven weekdays of each service in the input."""
    service_window = Window.partitionBy("service_id")
    observed = daily_df.selectExpr(
        "service_id",
        "weekday(sale_date) AS weekday",
        "1 AS days",
        "actual_amount AS amount",
    )
    weekday_spine = (
        daily_df.select("service_id")
        .distinct()
        .selectExpr(
            "service_id",
            "explode(sequence(0, 6)) AS weekday",
            "0 AS days",
            "0 AS amount",
        )
    )
    weekday_stats = (
        observed.unionByName(weekday_spine)
        .groupBy("service_id", "weekday")
        .agg(F.expr("sum(days) AS days"), F.expr("sum(amount) AS amount"))
        .withColumn("taken", F.sum("amount").over(service_window).cast("double"))
        .withColumn("mean", F.col("taken") / F.sum("days").over(service_window))
    )
    # Decimal sums don't depend on row order, so refitting is deterministic.
    ratio = (
        f"CAST(least(greatest(amount / mean, 0), days * {MAX_RATIO}) AS DECIMAL(20, 8))"
    )
    weekday_factors = (
        weekday_stats.filter("mean > 0")
        .groupBy("weekday")
        .agg(F.expr(f"double(sum({ratio}) + 1) / (sum(days) + 1) AS factor"))
    )
    full_week_window = service_window.orderBy("weekday").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level = F.col("taken") / F.expr("sum(days * factor)").over(full_week_window)
    expected = f"(amount + {FLEET_WEIGHT} * level * factor) / (days + {FLEET_WEIGHT})"
    return (
        # Broadcast the factors, which have only one row per weekday.
        weekday_stats.join(F.broadcast(weekday_factors), "weekday", "left")
        .fillna({"factor": 1.0})
        .withColumn("level", level)
        .selectExpr("service_id", "weekday", f"{expected} AS expected")
    )


def predict_revenue(model: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add ``predicted_amount`` to each daily row, dropping services that are not in the model."""
    return (
        daily_df.withColumn("weekday", F.weekday("sale_date"))
        .join(model, ["service_id", "weekday"])
        .selectExpr(*daily_df.columns, "expected AS predicted_amount")
    )
