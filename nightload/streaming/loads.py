"""Streaming jobs that monitor file loads.

Load records can arrive days late and must all be counted, so no watermark could safely expire state.
These jobs therefore keep their growing history in tables rather than in the state store. The history
is partitioned by day, and each micro-batch reads only the partitions it can affect.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightload.functions.dates import seconds_between, slot_start
from nightload.operators.file_loads import standard_loads
from nightload.operators.merges import union_by_name
from nightload.operators.runs import CALL_KEYS
from nightload.plans.tables import publish_max_per_key
from nightload.sources.layouts import Layout
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore
from nightload.specs import BY_SERVICE
from nightload.streaming.deliveries import Schedule

LATEST_LOADS = "latest_loads"
DISTINCT_LOADS = "distinct_loads"
HOURLY_LOADS = "hourly_loads"
LOAD_SESSIONS = "load_sessions"
LONGEST_SESSION = "longest_session"
RUN_EVENTS = "run_events"
RUN_MATCHES = "run_matches"

SESSION_GAP_MINUTES = 30
MAX_LOAD_DELAY = "INTERVAL 1 HOUR"


def start_freshness(
    history: DataFrame,
    store: TableStore,
    schedule: Schedule,
    layout: Layout = BY_SERVICE,
) -> StreamingQuery:
    """Maintain ``latest_loads``: the latest load for each service and table."""
    key_columns = ["service_id", "table_name"]
    order_columns = ["loaded_at", "file_name"]
    loads_df = standard_loads(history.filter("loaded_at IS NOT NULL"))
    return schedule.start(
        loads_df.select(*key_columns, "file_name", "loaded_at", "sync_id"),
        lambda rows, _: publish_max_per_key(
            store, LATEST_LOADS, rows, key_columns, order_columns, layout
        ),
    )


def start_hourly(
    history: DataFrame, store: TableStore, schedule: Schedule
) -> StreamingQuery:
    """Maintain ``hourly_loads``: throughput per UTC hour, computed from deduplicated records."""

    def update_hourly_loads(batch_df: DataFrame, _: int) -> None:
        store.create(DISTINCT_LOADS, batch_df.limit(0), _daily_layout("loaded_at"))
        partitions = store.layout(DISTINCT_LOADS).partitions_of(batch_df)
        store.rewrite(
            DISTINCT_LOADS,
            partitions,
            lambda existing_df: existing_df.unionByName(batch_df).distinct(),
        )
        hourly_df = (
            store.read(DISTINCT_LOADS, partitions)
            .groupBy(slot_start("loaded_at", 60).alias("hour_start"))
            .agg(
                F.expr("count(*) AS loads"),
                F.expr("count_if(bytes_loaded = 0) AS empty_loads"),
                F.expr("coalesce(sum(bytes_loaded), 0) AS total_bytes"),
            )
        )
        # An hour's load count never decreases, so the highest count is the most recent.
        monthly_layout = Layout(("hour_start",), per="month")
        publish_max_per_key(
            store, HOURLY_LOADS, hourly_df, ["hour_start"], ["loads"], monthly_layout
        )

    return schedule.start(history.filter("loaded_at IS NOT NULL"), update_hourly_loads)


def start_sessions(
    history: DataFrame, store: TableStore, schedule: Schedule
) -> StreamingQuery:
    """Maintain ``load_sessions``: loads sessionized by service. A late load can merge two sessions.

    Sessions are partitioned by end date and record their latest batch ID in ``delivery``. When a
    micro-batch is replayed after a failure, services it was already applied to are skipped.
    """
    intervals_df = standard_loads(history.filter("loaded_at IS NOT NULL")).selectExpr(
        "service_id",
        "loaded_at AS first_load_at",
        "loaded_at AS last_load_at",
        "1L AS loads",
        "sync_id AS min_sync_id",
        "sync_id AS max_sync_id",
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.withColumn("delivery", F.lit(batch_id).cast("bigint"))
        store.create(LOAD_SESSIONS, new_df.limit(0), _daily_layout("last_load_at"))
        max_session_days = (
            store.read(LONGEST_SESSION).first()[0]
            if store.exists(LONGEST_SESSION)
            else 0
        )
        gap = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
        latest_end = f"last_load_at + {gap} + INTERVAL {max_session_days} DAYS"

        def merge_sessions(existing_df: DataFrame) -> DataFrame:
            processed_df = (
                existing_df.filter(f"delivery >= {batch_id}")
                .select("service_id")
                .distinct()
            )
            merged_df = _sessionize(
                union_by_name(
                    [existing_df, new_df.join(processed_df, "service_id", "left_anti")]
                )
            )
            merged_df = scratch.save(merged_df)
            max_days_df = merged_df.selectExpr(
                "max(datediff(last_load_at, first_load_at)) AS days"
            )
            if (max_days_df.first()[0] or 0) > max_session_days:
                store.replace(LONGEST_SESSION, max_days_df)
            return merged_df

        with Scratch(store.spark) as scratch:
            store.rewrite(
                LOAD_SESSIONS,
                _get_day_partitions(new_df, f"first_load_at - {gap}", latest_end),
                merge_sessions,
            )

    return schedule.start(intervals_df, update_sessions)


def _sessionize(intervals_df: DataFrame) -> DataFrame:
    """Merge each service's intervals that are at most ``SESSION_GAP_MINUTES`` apart.

    Intervals starting in the same time bucket of that length always share a session. Pre-aggregating
    them limits the window function to one row per bucket, however busy the service is.
    """
    aggregations = [
        F.expr("min(first_load_at) AS first_load_at"),
        F.expr("max(last_load_at) AS last_load_at"),
        F.expr("sum(loads) AS loads"),
        F.expr("min(min_sync_id) AS min_sync_id"),
        F.expr("max(max_sync_id) AS max_sync_id"),
        F.expr("max(delivery) AS delivery"),
    ]
    window = Window.partitionBy("service_id").orderBy("first_load_at")
    max_previous_end = F.max("last_load_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id_expr = (
        f"count_if(first_load_at > busy_until + INTERVAL {SESSION_GAP_MINUTES} MINUTES)"
    )
    return (
        intervals_df.groupBy(
            "service_id", slot_start("first_load_at", SESSION_GAP_MINUTES).alias("slot")
        )
        .agg(*aggregations)
        .withColumn("busy_until", max_previous_end)
        .withColumn("session", F.expr(session_id_expr).over(window))
        .groupBy("service_id", "session")
        .agg(*aggregations)
        .drop("session")
    )


def _daily_layout(time_column: str) -> Layout:
    return Layout((time_column,), per="day")


def _get_day_partitions(
    rows: DataFrame, start_expr: str, end_expr: str
) -> Collection[str]:
    """Return the daily partitions from each row's ``start_expr`` to its ``end_expr``, inclusive."""
    ranges_df = rows.selectExpr(
        f"to_date({start_expr}) AS first", f"to_date({end_expr}) AS last"
    ).distinct()
    return _daily_layout("day").partitions_of(
        ranges_df.selectExpr("explode(sequence(first, last)) AS day")
    )


def start_run_matching(
    runs: DataFrame, history: DataFrame, store: TableStore, schedule: Schedule
) -> StreamingQuery:
    """Join runs to the loads that follow within an hour, regardless of arrival order.

    Each micro-batch adds its new matches to ``run_matches``; ``summarize_load_delays`` aggregates
    them.
    """
    loads_df = standard_loads(history.filter("loaded_at IS NOT NULL"))
    events_df = runs.selectExpr(
        *CALL_KEYS, "synced_at_utc AS at", "true AS is_run"
    ).unionByName(loads_df.selectExpr(*CALL_KEYS, "loaded_at AS at", "false AS is_run"))

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter("at IS NOT NULL").withColumn(
            "delivery", F.lit(batch_id).cast("bigint")
        )
        store.create(RUN_EVENTS, valid_df.limit(0), _daily_layout("at"))
        is_prior_batch = f"delivery < {batch_id}"
        store.rewrite(
            RUN_EVENTS,
            _get_day_partitions(batch_df, "at", "at"),
            lambda df: df.filter(is_prior_batch).union(valid_df),
        )
        candidates_df = store.read(
            RUN_EVENTS,
            _get_day_partitions(
                batch_df, f"at - {MAX_LOAD_DELAY}", f"at + {MAX_LOAD_DELAY}"
            ),
        )
        prior_df = candidates_df.filter(is_prior_batch).drop("delivery")
        new_runs_df = batch_df.filter("is_run").select(*CALL_KEYS)
        matches_df = (
            union_by_name(
                [
                    new_runs_df,
                    _compute_load_delays(batch_df, batch_df.union(prior_df)),
                    _compute_load_delays(prior_df, batch_df),
                ]
            )
            .groupBy(*CALL_KEYS)
            .agg(
                F.expr("count(delay) AS timely_loads"),
                F.expr("min(delay) AS first_delay_seconds"),
                F.expr("max(delay) AS last_delay_seconds"),
            )
        )
        store.put(RUN_MATCHES, batch_id, matches_df)

    return schedule.start(events_df, match_batch)


def _compute_load_delays(
    run_source_df: DataFrame, load_source_df: DataFrame
) -> DataFrame:
    runs_df = run_source_df.filter("is_run").selectExpr(*CALL_KEYS, "at AS run_at")
    return (
        load_source_df.filter("NOT is_run")
        .join(runs_df, CALL_KEYS)
        .filter(f"at BETWEEN run_at AND run_at + {MAX_LOAD_DELAY}")
        .select(*CALL_KEYS, seconds_between("run_at", "at").alias("delay"))
    )


def summarize_load_delays(store: TableStore) -> DataFrame:
    """Return the on-time load count and the first and last delay for each run seen so far."""
    return (
        store.read(RUN_MATCHES)
        .groupBy("sync_id", "service_id")
        .agg(
            F.expr("sum(timely_loads) AS timely_loads"),
            F.expr("min(first_delay_seconds) AS first_delay_seconds"),
            F.expr("max(last_delay_seconds) AS last_delay_seconds"),
        )
    )
