"""Monitoring reports that detect actual or imminent data loss in the sync."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.functions.dates import seconds_between
from nightload.functions.policies import LOOKBACK_DAYS, in_window
from nightload.functions.totals import total
from nightload.functions.workdays import DateRange, is_working_day, working_week_mask
from nightload.operators.file_loads import standard_loads
from nightload.operators.ordered import BLOCK_ROWS, KeyWindows
from nightload.operators.runs import CALL_KEYS, IS_NOT_APPLIED, count_landed_rows
from nightload.reports.profiles import EDIT_LAG_EXPR, compute_edit_lag_quantiles


def diff_refresh_windows(
    target: DataFrame, batch: DataFrame, windows: DataFrame
) -> DataFrame:
    """Summarize, per date, how overwriting each service's window would change the POS table.

    ``windows`` has one run per service, with its ``run_date`` and ``days``. The table has no
    primary key, so the diff compares the counts of identical rows on each side.
    """
    value_columns = [column for column in target.columns if column != "sync_id"]
    windows = windows.select(*CALL_KEYS, "run_date", "days")
    old_df = (
        target.drop("sync_id").join(windows, "service_id").withColumn("sign", F.lit(-1))
    )
    new_df = batch.join(windows, CALL_KEYS).withColumn("sign", F.lit(1))
    return (
        old_df.unionByName(new_df)
        .filter(in_window(["sale_date"], F.col("run_date"), F.col("days")))
        .groupBy(*value_columns)
        .agg(F.expr("count(*) AS copies"), F.expr("sum(sign) AS gain"))
        .groupBy("service_id", "sale_date")
        .agg(
            F.expr("sum((copies - abs(gain)) div 2) AS unchanged_rows"),
            F.expr("sum(greatest(gain, 0)) AS added_rows"),
            F.expr("sum(greatest(-gain, 0)) AS removed_rows"),
            total(F.expr("gain * amount")).alias("amount_change"),
        )
    )


def find_coverage_gaps(policies: DataFrame) -> DataFrame:
    """Find the date ranges between a service's runs of one table that no run covered.

    Every run covers its own date, so a gap lies between consecutive run dates and ends where the
    earliest look-back of any later run begins. A window partition has one row per run date.
    """
    coverage_start = """CASE mode WHEN 'full' THEN DATE '0001-01-01'
                         WHEN 'window' THEN run_date - days
                         ELSE run_date END"""
    latest_first = Window.partitionBy("service_id").orderBy(F.desc("run_date"))
    return (
        policies.groupBy("service_id", "run_date")
        .agg(F.expr(f"min({coverage_start}) AS reach"))
        .select(
            "service_id",
            F.date_add(F.lead("run_date").over(latest_first), 1).alias("gap_start"),
            F.date_sub(F.min("reach").over(latest_first), 1).alias("gap_end"),
        )
        .filter("gap_start <= gap_end")
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS gap_days")
    )


def find_days_without_sales(
    items: DataFrame, services: DataFrame, calendar: DateRange
) -> DataFrame:
    """Find working days with no POS rows between a service's first sale and its sync date."""
    first_day, last_day = (f"DATE '{day}'" for day in calendar)
    window = Window.partitionBy("service_id").orderBy("sale_date")
    sale_dates = (
        items.filter(f"sale_date BETWEEN {first_day} AND {last_day}")
        .select("service_id", "sale_date")
        .distinct()
        .withColumn("next_sale", F.lead("sale_date").over(window))
    )
    week_masks = services.select(
        "service_id", "sync_date", working_week_mask().alias("week")
    )
    return (
        sale_dates.join(week_masks.filter("sync_date IS NOT NULL"), "service_id")
        .withColumn(
            "quiet_until", F.expr(f"least(next_sale - 1, sync_date, {last_day})")
        )
        .filter("quiet_until > sale_date")
        .withColumn(
            "missing_day", F.expr("explode(sequence(sale_date + 1, quiet_until))")
        )
        .filter(is_working_day("missing_day", "week"))
        .selectExpr("service_id", "missing_day", "sale_date AS previous_sale_date")
    )


def find_unmatched_run_files(
    runs: DataFrame, run_tables: DataFrame, history: DataFrame
) -> DataFrame:
    """Find each run's tables that are listed but not loaded, or loaded but not listed."""
    key_columns = [*CALL_KEYS, "table_name"]
    listed = run_tables.join(runs, "sync_id").selectExpr(
        *CALL_KEYS, "lower(trim(table_name)) AS table_name", "true AS listed"
    )
    loaded = standard_loads(history).selectExpr(*key_columns, "false AS listed")
    return (
        listed.dropna()
        .unionByName(loaded)
        .groupBy(*key_columns)
        .agg(F.expr("""CASE WHEN every(listed) THEN 'not_loaded'
                        WHEN NOT any(listed) THEN 'not_listed' END AS problem"""))
        .filter("problem IS NOT NULL")
    )


def summarize_backlog(
    services: DataFrame,
    dated_runs: DataFrame,
    batches: Collection[DataFrame],
    look_back_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Report each service's idle time, pending runs and rows, and ``health``.

    Idle time is relative to the latest run across all services. A service is stalled once it has
    been idle for the whole look-back window, because from then on its next run will miss days.
    """
    is_pending = f"run_date IS NOT NULL AND {IS_NOT_APPLIED}"
    service_stats = (
        dated_runs.join(count_landed_rows(batches), CALL_KEYS, "left")
        .groupBy("service_id")
        .agg(
            F.expr("max(synced_at_utc) AS last_run_utc"),
            F.expr(f"count_if({is_pending}) AS pending_runs"),
            F.expr(f"sum(landed_rows) FILTER (WHERE {is_pending}) AS pending_rows"),
        )
    )
    health = f"""CASE WHEN last_run_utc IS NULL THEN 'never'
                      WHEN idle_seconds >= {look_back_days * 86400} THEN 'stalled'
                      WHEN pending_runs > 0 THEN 'behind'
                      ELSE 'current' END AS health"""
    return (
        services.join(service_stats, "service_id", "left")
        .withColumn("now", dated_runs.select(F.max("synced_at_utc")).scalar())
        .withColumn("idle_seconds", seconds_between("last_run_utc", "now"))
        .selectExpr(
            "service_id",
            "last_run_utc",
            "idle_seconds div 3600 AS idle_hours",
            "coalesce(pending_runs, 0) AS pending_runs",
            "coalesce(pending_rows, 0) AS pending_rows",
            health,
        )
    )


def detect_volume_anomalies(
    history: DataFrame,
    baseline_runs: int = 7,
    factor: int = 4,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find batches over ``factor`` times smaller or larger than the median of preceding runs."""
    series_keys = ["service_id", "table_name"]
    loads_with_size = history.filter("bytes_loaded IS NOT NULL")
    files = loads_with_size.groupBy("file_name").agg(
        F.expr("max(bytes_loaded) AS bytes_loaded")
    )
    batches = (
        standard_loads(files)
        .groupBy(*series_keys, "sync_id")
        .agg(F.expr("sum(bytes_loaded) AS batch_bytes"))
    )

    def collect_previous_sizes(window):
        return {
            "sizes": F.collect_list("batch_bytes").over(
                window.rowsBetween(-baseline_runs, -1)
            )
        }

    alert = f"""CASE WHEN {factor}BD * batch_bytes < usual_bytes THEN 'low'
                     WHEN batch_bytes > {factor}BD * usual_bytes THEN 'high' END AS alert"""
    return (
        KeyWindows(standard_loads(loads_with_size), series_keys, block_rows)
        .slide(batches, ["sync_id"], baseline_runs, collect_previous_sizes)
        .filter(f"size(sizes) = {baseline_runs}")
        .selectExpr(
            *batches.columns,
            f"get(sort_array(sizes), {baseline_runs // 2}) AS usual_bytes",
        )
        .selectExpr("*", alert)
        .filter("alert IS NOT NULL")
    )


def estimate_required_look_backs(
    services: DataFrame, dated_runs: DataFrame, tickets: DataFrame, percentile: int = 99
) -> DataFrame:
    """Estimate each service's required look-back from its history, alongside its ``num_days``.

    ``outage_days`` is the longest gap between run dates. ``edit_days`` is the given ``percentile``
    of the lag of late edits, those that the default look-back misses. ``advised_days`` is the
    larger of the two, and never less than the default, which the remaining edits still need.
    """
    window = Window.partitionBy("service_id").orderBy("run_date")
    outages = (
        dated_runs.select("service_id", "run_date")
        .dropna()
        .distinct()
        .withColumn("pause", F.datediff("run_date", F.lag("run_date").over(window)))
        .groupBy("service_id")
        .agg(F.expr("max(pause) AS outage_days"))
    )
    late_edits = tickets.filter(f"{EDIT_LAG_EXPR} > {LOOKBACK_DAYS}")
    edit_lags = compute_edit_lag_quantiles(
        late_edits, "service_id", [percentile]
    ).selectExpr("service_id", f"p{percentile}_days AS edit_days")
    return (
        services.select("service_id", "num_days")
        .join(outages, "service_id", "left")
        .join(edit_lags, "service_id", "left")
        .selectExpr(
            "*", f"greatest(outage_days, edit_days, {LOOKBACK_DAYS}) AS advised_days"
        )
    )
