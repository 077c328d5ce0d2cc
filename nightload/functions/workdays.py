"""Working-day arithmetic.

A working week is an integer bitmask where bits 0 to 6 represent Monday to Sunday. There is no
holiday lookup, so the previous working day is computed per row, without a calendar join or a
window function.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MONDAY_TO_FRIDAY = 0b0011111

# Inclusive start and end dates of a reporting calendar.
DateRange = tuple[date, date]
ALL_DATES: DateRange = (date.min, date.max)


def working_week_mask(business_days_col: str = "business_days") -> Column:
    """Build a bitmask from ``(weekday, is_business)`` entries, defaulting to Monday to Friday."""
    return F.expr(f"""CASE WHEN size({business_days_col}) > 0
            THEN aggregate({business_days_col}, 0, (week, entry) -> week | if(
                entry.is_business AND entry.weekday BETWEEN 1 AND 7, 1 << (entry.weekday - 1), 0))
            ELSE {MONDAY_TO_FRIDAY} END""")


def _rotate_week_mask_sql(date_sql: str, week_mask: str) -> str:
    """Build SQL that rotates the bitmask so that bit 0 is the weekday of ``date_sql``."""
    return f"((({week_mask} | ({week_mask} << 7)) >> weekday({date_sql})) & 127)"


def is_working_day(date_sql: str, week_mask: str) -> Column:
    return F.expr(f"getbit({week_mask}, weekday({date_sql})) = 1")


def previous_working_day_sql(
    date_sql: str, week_mask: str, date_range: DateRange
) -> str:
    """Build the SQL for ``previous_working_day``, shared with the SQL function used by reports."""
    start_date, end_date = date_range
    upper_bound = f"least({date_sql}, DATE '{end_date}' + 1)"
    # The rotated mask also covers the seven days before upper_bound; the highest bit is the latest.
    candidate = f"date_sub({upper_bound}, 8 - length(bin({_rotate_week_mask_sql(upper_bound, week_mask)})))"
    is_valid = f"{date_sql} IS NOT NULL AND {week_mask} <> 0 AND {candidate} >= DATE '{start_date}'"
    return f"CASE WHEN {is_valid} THEN {candidate} END"


def previous_working_day(
    date_sql: str, week_mask: str, date_range: DateRange
) -> Column:
    """Return the latest working day in the range strictly before ``date_sql``, or null if none."""
    return F.expr(previous_working_day_sql(date_sql, week_mask, date_range))


def working_day_of_month(date_sql: str, week_mask: str) -> Column:
    """Count the working days from the first of the month through ``date_sql``, inclusive."""
    first_week_mask = _rotate_week_mask_sql(f"trunc({date_sql}, 'month')", week_mask)
    full_week_days = f"day({date_sql}) div 7 * bit_count({week_mask})"
    partial_week_days = (
        f"bit_count({first_week_mask} & ((1 << (day({date_sql}) % 7)) - 1))"
    )
    return F.expr(f"int({full_week_days} + {partial_week_days})")
