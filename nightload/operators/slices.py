"""Determine which runs purge each *slice* of a table: one service's day, or its year and month.

Testing every slice against every run of its service would be quadratic. Instead, each run's range
is encoded as a few *marks* keyed by day or period, and marks and slices are aggregated together. A
mark applies to a single slice (``own``), a calendar year (``whole_year``), or everything from that
point on (``onward``). A full refresh is an onward mark with a null key, since nulls sort first.

``policies`` has ``sync_id``, ``_mode``, ``_as_of`` and ``_days``, plus the table's scope columns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.operators.merges import union_by_name
from nightload.specs import TableSpec

# Sentinel run ids that sort before and after every real one.
BEFORE_ALL_RUNS = -(2**63)
AFTER_ALL_RUNS = 2**63 - 1


def resolve_slice_purges(
    table: TableSpec, rows: DataFrame, policies: DataFrame
) -> DataFrame:
    """Return one row per slice and ``_origin``, with the latest purging ``sync_id``, if any.

    ``rows`` must have ``_run``, the run that delivers them now, and ``_origin``, the run they are
    attributed to. For each slice that is purged or receives rows, one output row is flagged
    ``_touched``. The day of the table's single date column is returned as ``_day``. Rows and marks
    are aggregated before any window function buffers them.
    """
    scope = table.scope
    marks = [policies.filter("_mode = 'full'").selectExpr("*", "sync_id AS onward")]
    if table.date_columns:
        slice_key, (date_column,) = ["_day"], table.date_columns
        rows = rows.withColumn("_day", F.to_date(date_column))
        marks.append(_window_marks(policies))
        year_purges = [
            F.max("whole_year").over(Window.partitionBy(*scope, F.year("_day")))
        ]
    else:
        slice_key = list(table.period_columns)
        marks.append(_period_marks(policies, *slice_key, table.wrap_year))
        year_purges = []
    slice_window = Window.partitionBy(*scope, *slice_key)
    is_latest_origin = F.col("_origin") == F.max("_origin").over(slice_window)
    has_new_rows = F.max("_run").over(slice_window) > BEFORE_ALL_RUNS
    purged_by = F.greatest(F.max("own").over(slice_window), "onward", *year_purges)

    events = union_by_name([rows.select(*scope, *slice_key, "_origin", "_run"), *marks])
    run_columns = [
        name
        for name in ("_run", "own", "whole_year", "onward")
        if name in events.columns
    ]
    return (
        events.groupBy(*scope, *slice_key, "_origin")
        .agg(*(F.max(name).alias(name) for name in run_columns))
        # Apply the window with the coarsest partitioning first, so the others reuse its shuffle.
        .withColumn(
            "onward",
            F.max("onward").over(Window.partitionBy(*scope).orderBy(slice_key[0])),
        )
        .withColumns(
            {
                "sync_id": purged_by,
                "_is_last": is_latest_origin,
                "_gets_rows": has_new_rows,
            }
        )
        .filter("_origin IS NOT NULL")
        .withColumn(
            "_touched", F.expr("_is_last AND (_gets_rows OR sync_id IS NOT NULL)")
        )
        .select(*scope, *slice_key, "_origin", "sync_id", "_touched")
    )


def windows_by_day(days: DataFrame, policies: DataFrame) -> DataFrame:
    """Join each window policy to every ``_day`` of its service in ``days`` that it covers."""
    mark_keys_expr = "stack(2, _day, true, trunc(_day, 'year'), false) AS (mark, exact)"
    lookup_keys = (
        days.select("service_id", "_day").distinct().selectExpr("*", mark_keys_expr)
    )
    marks = _window_marks(policies).selectExpr(
        *policies.columns, "_day AS mark", "own IS NOT NULL AS exact"
    )
    return lookup_keys.join(marks, ["service_id", "mark", "exact"]).drop(
        "mark", "exact"
    )


def _window_marks(policies: DataFrame) -> DataFrame:
    """Build a mark per day in a window's first and last year, and one per whole year in between."""
    start, end = "(_as_of - _days)", "_as_of"
    year_start = "make_date(_year, 1, 1)"
    year_end = "make_date(_year, 12, 31)"
    days = f"sequence(greatest({start}, {year_start}), least({end}, {year_end}))"
    return (
        policies.filter("_mode = 'window'")
        .selectExpr("*", f"explode(sequence(year({start}), year({end}))) AS _year")
        .selectExpr("*", f"_year NOT IN (year({start}), year({end})) AS _whole")
        .selectExpr(
            *policies.columns,
            f"explode(if(_whole, array({year_start}), {days})) AS _day",
            "if(_whole, NULL, sync_id) AS own",
            "if(_whole, sync_id, NULL) AS whole_year",
        )
    )


def _period_marks(
    policies: DataFrame, year_column: str, month_column: str, wrap_year: bool
) -> DataFrame:
    """Build the marks for year and month policies.

    A year policy gets an onward mark on the previous year. A month policy gets one mark each for
    the current and previous month.
    """
    monthly = policies.filter("_mode = 'month'").selectExpr("*", "sync_id AS own")
    last_two_months = "explode(array(month(_as_of) - 1, month(_as_of)))"
    previous_year = f"year(_as_of) - 1 AS `{year_column}`"
    marks = [
        policies.filter("_mode = 'year'").selectExpr(
            "*", "sync_id AS onward", previous_year
        ),
        monthly.selectExpr(
            "*",
            f"year(_as_of) AS `{year_column}`",
            f"{last_two_months} AS `{month_column}`",
        ),
    ]
    if wrap_year:
        january = monthly.filter("month(_as_of) = 1")
        marks.append(january.selectExpr("*", previous_year, f"12 AS `{month_column}`"))
    return union_by_name(marks)
