"""Day and month dimensions, and each service's working days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.functions.dates import date_parts, iso_weekday, localized_names
from nightload.functions.workdays import (
    MONDAY_TO_FRIDAY,
    DateRange,
    is_working_day,
    previous_working_day,
    working_day_of_month,
    working_week_mask,
)
from nightload.operators.ordered import assign_consecutive_ids

DAY_PARTS = ["year", "month", "day_of_month", "iso_week", "quarter", "weekday"]


def date_spine(
    spark: SparkSession, start: date, end: date, inclusive_end: bool = False
) -> DataFrame:
    """Return one ``day`` row per date from ``start`` up to ``end``; a reversed range is empty."""
    num_days = max((end - start).days + inclusive_end, 0)
    # One partition per decade keeps a typical calendar in one or two files.
    offsets = spark.range(num_days, numPartitions=num_days // 3653 + 1)
    return offsets.selectExpr(f"date_add(DATE '{start}', int(id)) AS day")


def years_covering(rows: DataFrame, column: str, min_range: DateRange) -> DateRange:
    """Extend ``min_range`` to cover the full year of every date in ``column``."""
    min_year, max_year = rows.select(
        F.min(F.year(column)), F.max(F.year(column))
    ).first()
    if min_year is None:
        return min_range
    return min(min_range[0], date(min_year, 1, 1)), max(
        min_range[1], date(max_year, 12, 31)
    )


def day_dimension(
    spark: SparkSession, first_day: date, last_day: date, language: str = "es"
) -> DataFrame:
    """Return one row per day in the inclusive range, with date parts and localized names."""
    parts = date_parts("day")
    return date_spine(spark, first_day, last_day, inclusive_end=True).withColumns(
        {name: parts[name].cast("smallint") for name in DAY_PARTS}
        | localized_names("day", language)
    )


def month_dimension(days: DataFrame) -> DataFrame:
    """Return the distinct months of a day dimension, numbered from 1 in date order."""
    months = days.filter("year <> 0 AND month <> 0").select(
        "year", "month", "month_name", "month_abbr"
    )
    numbered = assign_consecutive_ids(months.distinct(), ["year", "month"], "id")
    return numbered.selectExpr("id", *months.columns, "string(NULL) AS control")


def working_day_entries(services: DataFrame) -> DataFrame:
    """Explode each service's ``business_days`` list into one row per entry."""
    return services.selectExpr(
        "service_id", "explode(business_days) AS entry"
    ).selectExpr("service_id", "entry.weekday", "entry.is_business", "false AS seeded")


def seed_working_days(entries: DataFrame, services: DataFrame) -> DataFrame:
    """Append a default Monday-to-Friday week for every service that has no entries."""
    unconfigured = services.join(
        entries.select("service_id").distinct(), "service_id", "left_anti"
    )
    defaults = unconfigured.selectExpr(
        "service_id", "explode(sequence(1S, 7S)) AS weekday"
    ).selectExpr(
        "*",
        f"getbit({MONDAY_TO_FRIDAY}, weekday - 1) = 1 AS is_business",
        "true AS seeded",
    )
    return entries.unionByName(defaults)


def business_calendar(services: DataFrame) -> DataFrame:
    """Build a daily calendar for the year of each service's sync date.

    Working days are flagged and numbered within each month.
    """
    year_dates_sql = (
        "sequence(trunc(sync_date, 'year'), make_date(year(sync_date), 12, 31))"
    )
    days = (
        services.filter("sync_date IS NOT NULL")
        .withColumn("week", working_week_mask())
        .selectExpr("service_id", "week", f"explode({year_dates_sql}) AS day")
    )
    return days.select(
        "service_id",
        "day",
        iso_weekday("day").cast("smallint").alias("weekday"),
        is_working_day("day", "week").alias("is_business"),
        working_day_of_month("day", "week").alias("business_day_no"),
    )


def with_previous_working_days(
    rows: DataFrame, anchor_column: str, calendar: DateRange, week_column: str = "week"
) -> DataFrame:
    """Add ``yesterday`` and ``day_before_yesterday``: the two working days before the anchor."""
    return rows.withColumn(
        "yesterday", previous_working_day(anchor_column, week_column, calendar)
    ).withColumn(
        "day_before_yesterday", previous_working_day("yesterday", week_column, calendar)
    )


def service_weeks(services: DataFrame) -> DataFrame:
    """Return each service's working ``week`` bitmask and its sync date as ``default_anchor``."""
    return services.select(
        "service_id",
        working_week_mask().alias("week"),
        F.expr("sync_date AS default_anchor"),
    )


def with_relative_dates(
    rows: DataFrame, column: str, services: DataFrame, calendar: DateRange
) -> DataFrame:
    """Add each row's ``anchor`` date and its service's two preceding working days.

    The anchor defaults to the service's sync date when the row's date is null.
    """
    with_anchor = rows.join(service_weeks(services), "service_id", "left").withColumns(
        {
            "anchor": F.coalesce(F.to_date(column), "default_anchor"),
            "week": F.expr(f"coalesce(week, {MONDAY_TO_FRIDAY})"),
        }
    )
    resolved = with_previous_working_days(with_anchor, "anchor", calendar)
    return resolved.drop("week", "default_anchor")
