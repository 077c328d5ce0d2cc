"""Derive the as-of dates for each service's reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.functions.text import folded, normalize_text_sql, trim_to_null
from nightload.functions.workdays import DateRange, working_week_mask
from nightload.functions.zones import DEFAULT_ZONE, resolve_time_zone, local_time
from nightload.operators.calendars import with_previous_working_days
from nightload.operators.file_loads import latest_loads


def get_date_override(tag: str) -> Column:
    """Return a ``services`` row's first non-null date override whose normalized tag matches."""
    is_match = f"{normalize_text_sql('entry.tag')} = '{tag.lower()}' AND entry.custom_date IS NOT NULL"
    return F.expr(
        f"to_date(get(filter(date_overrides, entry -> {is_match}), 0).custom_date)"
    )


def with_service_date(services: DataFrame) -> DataFrame:
    """Add the business date, ``service_date``, and whether it is ``overridden``.

    It is the day after the stored sync date when ``service_day`` is ``tomorrow`` or unset, since
    such shops sync at closing time for the next morning. Any other value means the sync date.
    """
    is_next_day = trim_to_null("service_day").isNull() | (
        folded("service_day") == "tomorrow"
    )
    override = get_date_override("serviceDate")
    return services.withColumns(
        {
            "service_date": F.coalesce(
                override, F.date_add("sync_date", is_next_day.cast("int"))
            ),
            "overridden": override.isNotNull(),
        }
    )


def get_sync_dates(services: DataFrame, load_history: DataFrame) -> DataFrame:
    """Return each service's latest file load time, in UTC and local time, and its ``sync_date``.

    An override changes only the date. The service's own time zone is used exactly as stored.
    """
    zone = resolve_time_zone(F.coalesce("timezone", F.lit(DEFAULT_ZONE)))
    local_ts = local_time("last_load_utc", zone)
    return services.join(
        latest_loads(load_history, services), "service_id", "left"
    ).select(
        "service_id",
        "last_load_utc",
        local_ts.alias("sync_datetime"),
        F.coalesce(get_date_override("syncDate"), F.to_date(local_ts)).alias(
            "sync_date"
        ),
    )


def named_dates(services: DataFrame, calendar: DateRange) -> DataFrame:
    """Unpivot each service's business date and last two working days to ``tag``, ``named_date``."""
    with_week_mask = with_service_date(services).withColumn("week", working_week_mask())
    return with_previous_working_days(with_week_mask, "sync_date", calendar).selectExpr(
        "service_id",
        """stack(3, 'service date', service_date,
                    'yesterday', yesterday,
                    'day before yesterday', day_before_yesterday) AS (tag, named_date)""",
    )


def named_months(named_dates: DataFrame) -> DataFrame:
    """Return the year and month of each named date."""
    return named_dates.selectExpr(
        "service_id",
        "tag",
        "smallint(year(named_date)) AS named_year",
        "smallint(month(named_date)) AS named_month",
    )
