"""Parse refresh policies from a run's comments and select the rows that each policy covers.

The predicates never return null: a comparison with a null value is treated as out of range.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightload.functions.text import folded, fully_matches

# Values in a table entry's two comment fields that select each refresh mode.
FULL_REFRESH = "-1"
YEAR_REFRESH_COMMENT = "last year + ytd"
MONTH_REFRESH_COMMENT = "last month + mtd"

MAX_DAYS = 99_999
LOOKBACK_DAYS = 5


def window_days(comment1: Column | str) -> Column:
    """Parse a digits-only comment as a day count from 1 to ``MAX_DAYS``, or return null."""
    text = F.trim(comment1)
    days = F.when(fully_matches(text, "0*[0-9]{1,9}"), text.try_cast("int"))
    return F.when(days.between(1, MAX_DAYS), days)


def refresh_mode(comment1: Column | str, comment2: Column | str) -> Column:
    """Return the first matching mode: ``full``, ``year``, ``month``, ``window`` or ``none``."""
    normalized_comment = folded(comment2)
    return (
        F.when(F.trim(comment1) == FULL_REFRESH, "full")
        .when(normalized_comment == YEAR_REFRESH_COMMENT, "year")
        .when(normalized_comment == MONTH_REFRESH_COMMENT, "month")
        .when(window_days(comment1).isNotNull(), "window")
        .otherwise("none")
    )


def _is_true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def in_window(
    ts_cols: Iterable[Column | str], as_of: Column, days: Column | int
) -> Column:
    """Check whether any of the timestamps falls on a date from ``as_of - days`` to ``as_of``.

    Both bounds are inclusive, so a five-day lookback covers six dates.
    """
    start_date = F.date_sub(as_of, days)
    return _is_true(
        reduce(or_, (F.to_date(col).between(start_date, as_of) for col in ts_cols))
    )


def since_last_year(year: Column, as_of: Column) -> Column:
    """Check whether a period is in the year before ``as_of`` or any later year."""
    return _is_true(year >= F.year(as_of) - 1)


def since_last_month(
    year: Column, month: Column, as_of: Column, wrap_year: bool = False
) -> Column:
    """Check whether a period is the month of ``as_of`` or the previous month of the same year.

    In January, the previous month is month 0, which holds opening balances. ``wrap_year`` also
    includes the prior December.
    """
    current_year = F.year(as_of)
    current_month = F.month(as_of)
    in_range = (year == current_year) & month.between(current_month - 1, current_month)
    if wrap_year:
        in_range |= (current_month == 1) & (year == current_year - 1) & (month == 12)
    return _is_true(in_range)


def arrival_status(
    ts_cols: list[str], run_date: Column, days: int = LOOKBACK_DAYS
) -> Column:
    """Classify a row against its run's window. Only ``in_window`` rows had old versions purged."""
    latest_date = F.array_max(F.array(*(F.to_date(col) for col in ts_cols)))
    return (
        F.when(run_date.isNull(), "no_run")
        .when(latest_date.isNull(), "undated")
        .when(in_window(ts_cols, run_date, days), "in_window")
        .when(latest_date > run_date, "future")
        .otherwise("late")
    )
