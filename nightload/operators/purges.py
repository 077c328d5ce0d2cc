"""Purge operations for one sync date per service. Each returns the retained rows.

``as_of`` has one row per service, with ``service_id``, ``sync_date`` and, for windows, ``days``.
Nothing is purged for a service that is missing from it or has a null date or day count. To apply
several runs per service at once, see ``nightload.operators.refresh``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.functions.policies import (
    MAX_DAYS,
    in_window,
    since_last_month,
    since_last_year,
)


def _with_window_flag(
    rows: DataFrame, as_of: DataFrame, date_columns: Sequence[str]
) -> DataFrame:
    windows = as_of.filter(f"days BETWEEN 1 AND {MAX_DAYS}").selectExpr(
        "service_id", "sync_date AS _as_of", "days AS _days"
    )
    is_in_window = in_window(date_columns, F.col("_as_of"), F.col("_days"))
    return rows.join(windows, "service_id", "left").select(
        *rows.columns, is_in_window.alias("_covered")
    )


def filter_to_window(
    rows: DataFrame, as_of: DataFrame, date_columns: Sequence[str]
) -> DataFrame:
    """Return the rows a run re-sends: those with any date column in their service's window."""
    return (
        _with_window_flag(rows, as_of, date_columns).filter("_covered").drop("_covered")
    )


def purge_window(
    rows: DataFrame, as_of: DataFrame, date_columns: Sequence[str]
) -> DataFrame:
    """Drop the rows with any date column in the window. Undated and future rows are retained."""
    return (
        _with_window_flag(rows, as_of, date_columns)
        .filter("NOT _covered")
        .drop("_covered")
    )


def replace_window(
    target: DataFrame, batch: DataFrame, as_of: DataFrame, date_columns: Sequence[str]
) -> DataFrame:
    """Replace the target's rows in the window with the batch's rows in the window.

    Requires no key, propagates deletes and preserves duplicates.
    """
    return purge_window(target, as_of, date_columns).unionByName(
        filter_to_window(batch, as_of, date_columns)
    )


def purge_children(
    children: DataFrame,
    parents: DataFrame,
    on: Sequence[str],
    as_of: DataFrame,
    date_columns: Sequence[str],
) -> DataFrame:
    """Drop the children of parents with any date column in the window. Orphans are retained."""
    parent_keys = (
        filter_to_window(parents, as_of, date_columns)
        .select("service_id", *on)
        .distinct()
    )
    return children.join(parent_keys, parent_keys.columns, "left_anti").select(
        *children.columns
    )


def _with_sync_date(rows: DataFrame, as_of: DataFrame) -> tuple[DataFrame, Column]:
    sync_dates = as_of.selectExpr("service_id", "sync_date AS _as_of")
    return rows.join(sync_dates, "service_id", "left"), F.col("_as_of")


def purge_years(rows: DataFrame, as_of: DataFrame, year_column: str) -> DataFrame:
    """Drop the rows from the previous year onwards."""
    joined, sync_date = _with_sync_date(rows, as_of)
    return joined.filter(~since_last_year(F.col(year_column), sync_date)).select(
        *rows.columns
    )


def purge_months(
    rows: DataFrame,
    as_of: DataFrame,
    year_column: str,
    month_column: str,
    wrap_year: bool = False,
) -> DataFrame:
    """Drop the current and previous months. In January, drop December only with ``wrap_year``."""
    retained = preview_month_wrap(rows, as_of, year_column, month_column)
    if wrap_year:
        retained = retained.filter("NOT purged_if_wrapped")
    return retained.drop("purged_if_wrapped")


def preview_month_wrap(
    rows: DataFrame, as_of: DataFrame, year_column: str, month_column: str
) -> DataFrame:
    """Return the rows retained by a month purge.

    ``purged_if_wrapped`` flags the rows that ``wrap_year`` would also drop.
    """
    joined, sync_date = _with_sync_date(rows, as_of)
    period_args = F.col(year_column), F.col(month_column), sync_date
    return joined.filter(~since_last_month(*period_args)).select(
        *rows.columns,
        since_last_month(*period_args, wrap_year=True).alias("purged_if_wrapped"),
    )
