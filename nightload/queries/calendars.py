"""Queries for calendar dimensions and reporting as-of dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.functions.dates import date_parts, localized_names
from nightload.functions.policies import LOOKBACK_DAYS
from nightload.operators import calendars
from nightload.plans.reporting_dates import (
    register_relative_dates,
    register_service_dates,
    register_sync_dates,
    publish_named_periods,
)
from nightload.plans.setup import build_calendar
from nightload.queries.common import CALENDAR_SPAN
from nightload.sources.dataset import Dataset
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore


def calendar_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the day dimension over a date range that covers every ticket."""
    return _build_calendar_warehouse(Dataset(spark, data_dir)).read("days")


def month_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month dimension from the day dimension."""
    return _build_calendar_warehouse(Dataset(spark, data_dir)).read("months")


def business_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's current-year calendar, with working days flagged and numbered."""
    return calendars.business_calendar(Dataset(spark, data_dir).read("services"))


def seed_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the working-day table, defaulting to Monday to Friday for services with no entries."""
    services = Dataset(spark, data_dir).read("services")
    warehouse = Scratch(spark).store("warehouse")
    entries = calendars.working_day_entries(services)
    warehouse.replace("business_days", calendars.seed_working_days(entries, services))
    return warehouse.read("business_days")


def ticket_date_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's date parts, Spanish and English day and month names, and day offsets."""
    spanish_names = localized_names("sale_date", "es")
    english_names = localized_names("sale_date", "en")
    attributes = {
        **date_parts("sale_date"),
        **{f"{name}_es": column for name, column in spanish_names.items()},
        "month_name_en": english_names["month_name"],
        "day_name_en": english_names["day_name"],
        "window_start": F.date_sub("sale_date", LOOKBACK_DAYS),
        "next_day": F.date_add("sale_date", 1),
        "entry_lag_days": F.datediff(F.to_date("created_at"), "sale_date"),
    }
    tickets = Dataset(spark, data_dir).read("ticket_headers")
    return tickets.withColumns(attributes).select("ticket_id", *attributes)


def relative_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two working days before each ticket, using its service's working week.

    Also registers the lookup in the session as the SQL function ``relative_date``.
    """
    data = Dataset(spark, data_dir)
    services = data.read("services")
    tickets = data.read("ticket_headers")
    register_relative_dates(services, CALENDAR_SPAN)
    dated_tickets = calendars.with_relative_dates(
        tickets, "sale_date", services, CALENDAR_SPAN
    )
    return dated_tickets.select(
        "ticket_id", "anchor", "yesterday", "day_before_yesterday"
    )


def service_sync_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's sync date and time, based on its most recently loaded file."""
    data = Dataset(spark, data_dir)
    return register_sync_dates(data.read("services"), data.read("load_history"))


def service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's business date."""
    return register_service_dates(Dataset(spark, data_dir).read("services"))


def named_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's named dates joined to their months, as published for reports."""
    warehouse = Scratch(spark).store("warehouse")
    publish_named_periods(
        warehouse, Dataset(spark, data_dir).read("services"), CALENDAR_SPAN
    )
    return warehouse.read("named_dates").join(
        warehouse.read("named_months"), ["service_id", "tag"]
    )


def _build_calendar_warehouse(data: Dataset) -> TableStore:
    warehouse = Scratch(data.spark).store("warehouse")
    date_range = calendars.years_covering(
        data.read("ticket_headers"), "sale_date", CALENDAR_SPAN
    )
    build_calendar(warehouse, date_range)
    return warehouse
