"""Date parts, localized names and date arithmetic.

All functions are independent of the system locale and the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightload.functions.text import fully_matches

# Month and day names by language, starting with January and Monday.
MONTH_NAMES = {
    "es": "Enero Febrero Marzo Abril Mayo Junio Julio Agosto "
    "Septiembre Octubre Noviembre Diciembre",
    "en": "January February March April May June July August September October November December",
}
DAY_NAMES = {
    "es": "Lunes Martes Miércoles Jueves Viernes Sábado Domingo",
    "en": "Monday Tuesday Wednesday Thursday Friday Saturday Sunday",
}

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Sentinel value that source databases use for a missing date.
ZERO_DATE = "0000-00-00"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the numeric parts of a date, keyed by name.

    ``year`` is the calendar year, not the ISO week year, so 1 January can be in week 52 or 53.
    """
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "quarter": F.quarter(date_col),
        "iso_week": F.weekofyear(date_col),
        "weekday": iso_weekday(date_col),
    }


def localized_names(date_col: Column | str, language: str) -> dict[str, Column]:
    """Return a date's localized month and day names and their three-letter abbreviations."""
    month_name = F.get(
        F.split(F.lit(MONTH_NAMES[language]), " "), F.month(date_col) - 1
    )
    day_name = F.get(F.split(F.lit(DAY_NAMES[language]), " "), F.weekday(date_col))
    return {
        "month_name": month_name,
        "month_abbr": F.substring(month_name, 1, 3),
        "day_name": day_name,
        "day_abbr": F.substring(day_name, 1, 3),
    }


def parse_iso_date(text: Column | str) -> Column:
    """Parse the trimmed text strictly as YYYY-MM-DD, returning null if it is invalid."""
    trimmed = F.trim(text)
    parsed_date = trimmed.try_cast("date")
    return F.when(
        fully_matches(trimmed, ISO_DATE) & (F.year(parsed_date) > 0), parsed_date
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds from one wall-clock timestamp column to a later one."""
    return F.expr(f"CAST({end_col} - {start_col} AS BIGINT)")


def slot_start(ts_col: str, minutes: int) -> Column:
    """Floor a wall-clock timestamp to the start of its interval. ``minutes`` must divide 60."""
    return F.expr(
        f"make_timestamp_ntz(year({ts_col}), month({ts_col}), day({ts_col}), hour({ts_col}), "
        f"int(minute({ts_col}) div {minutes} * {minutes}), 0)"
    )


def to_utc_timestamp_ntz(timestamp_sql: str) -> Column:
    """Convert a SQL timestamp expression to a TIMESTAMP_NTZ in UTC."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({timestamp_sql}), {EPOCH})")
