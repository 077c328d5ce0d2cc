"""Expose each service's reporting dates as tables and SQL functions.

The functions are SQL UDFs, so Spark plans each call as a join with a temporary view.
"""

from pyspark.sql import DataFrame, SparkSession

from nightload.functions.text import normalize_text_sql
from nightload.functions.workdays import (
    ALL_DATES,
    MONDAY_TO_FRIDAY,
    DateRange,
    previous_working_day_sql,
)
from nightload.operators.calendars import service_weeks
from nightload.operators.service_dates import (
    named_dates,
    named_months,
    get_sync_dates,
    with_service_date,
)
from nightload.sources.store import TableStore

LOAD_HISTORY = "load_history"


def get_calendar_span(warehouse: TableStore) -> DateRange:
    """Return the date range of the day dimension, or ``ALL_DATES`` if it is missing or empty."""
    if not warehouse.exists("days"):
        return ALL_DATES
    min_date, max_date = (
        warehouse.read("days").selectExpr("min(day)", "max(day)").first()
    )
    return (min_date, max_date) if min_date else ALL_DATES


def register_reporting_dates(warehouse: TableStore) -> None:
    """Register all date functions using the warehouse's settings, calendar and load history."""
    services = warehouse.read("services")
    register_service_dates(services)
    register_relative_dates(services, get_calendar_span(warehouse))
    if warehouse.location(LOAD_HISTORY).exists():
        register_sync_dates(services, warehouse.read(LOAD_HISTORY))


def register_sync_dates(services: DataFrame, load_history: DataFrame) -> DataFrame:
    """Define ``sync_date(service_id)``, ``sync_datetime(service_id)`` and view ``sync_dates``."""
    dates = get_sync_dates(services, load_history)
    dates.createOrReplaceTempView("sync_dates")
    for name, data_type in (("sync_date", "DATE"), ("sync_datetime", "TIMESTAMP_NTZ")):
        _define(
            dates.sparkSession,
            f"{name}(id STRING)",
            data_type,
            _lookup_sql("sync_dates", name),
        )
    return dates


def register_service_dates(services: DataFrame) -> DataFrame:
    """Define ``service_date(service_id)`` and the view ``service_dates``."""
    dates = with_service_date(services).select(
        "service_id", "service_date", "overridden"
    )
    dates.createOrReplaceTempView("service_dates")
    body = _lookup_sql("service_dates", "service_date")
    _define(dates.sparkSession, "service_date(id STRING)", "DATE", body)
    return dates


def register_relative_dates(services: DataFrame, calendar_span: DateRange) -> None:
    """Define ``relative_date(service_id, tag, anchor)``.

    The tags ``yesterday`` and ``day before yesterday`` give the service's last two working days
    before the anchor, or before its sync date if the anchor is null. Any other tag gives null.
    """
    spark = services.sparkSession
    service_weeks(services).createOrReplaceTempView("service_weeks")
    previous_day_sql = previous_working_day_sql("day", "week", calendar_span)
    _define(spark, "previous_working_day(day DATE, week INT)", "DATE", previous_day_sql)
    tagged_day_sql = f"""CASE {normalize_text_sql("tag")}
        WHEN 'yesterday' THEN previous_working_day(day, week)
        WHEN 'day before yesterday'
            THEN previous_working_day(previous_working_day(day, week), week) END"""
    _define(
        spark,
        "tagged_working_day(tag STRING, day DATE, week INT)",
        "DATE",
        tagged_day_sql,
    )
    anchor_sql = f"coalesce(anchor, {_lookup_sql('service_weeks', 'default_anchor')})"
    week_sql = f"coalesce({_lookup_sql('service_weeks', 'week')}, {MONDAY_TO_FRIDAY})"
    signature = "relative_date(id STRING, tag STRING, anchor DATE)"
    _define(
        spark, signature, "DATE", f"tagged_working_day(tag, {anchor_sql}, {week_sql})"
    )


def publish_named_periods(
    warehouse: TableStore, services: DataFrame, calendar_span: DateRange
) -> None:
    """Overwrite the ``named_dates`` and ``named_months`` tables."""
    dates = named_dates(services, calendar_span)
    warehouse.replace_all({"named_dates": dates, "named_months": named_months(dates)})


def refresh_named_periods(warehouse: TableStore, services: DataFrame) -> None:
    """Republish the named periods using the warehouse's calendar, if ``named_dates`` exists."""
    if warehouse.exists("named_dates"):
        publish_named_periods(warehouse, services, get_calendar_span(warehouse))


def _lookup_sql(view: str, column: str) -> str:
    return f"(SELECT max({column}) FROM {view} WHERE service_id = id)"


def _define(spark: SparkSession, signature: str, return_type: str, body: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {return_type} RETURN {body}"
    )
