"""Append-only audit log of each call's outcome per load phase, and its summary tables.

Jobs never scan the log's history. Instead, every append incrementally updates two tables:

- ``audit_summary``: one row per service, with its max ids, last applied run and open rejections.
- ``audit_calls``: one row per call, with its logged messages. Calls that aren't finalised share one
  partition. The rest are partitioned by run id range, so a job reads only those of its runs.

Both updates are idempotent. After a failure, or in a warehouse that lacks these tables, they catch
up by replaying any appends they may have missed.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.operators.joins import null_safe_join
from nightload.operators.merges import union_by_name
from nightload.operators.ordered import assign_consecutive_ids
from nightload.operators.runs import CALL_KEYS, OK
from nightload.sources.layouts import NULL_PARTITION, Layout
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore

AUDIT_LOG = "audit_log"
AUDIT_SUMMARY = "audit_summary"
AUDIT_CALLS = "audit_calls"
AUDIT_COLUMNS = ["phase", "id", "message", "logged_at", "service_id", "sync_id"]
PRE_LOAD, POST_LOAD = "pre", "post"

RUNS_PER_PARTITION = 1_000_000
CALL_SUMMARY_LAYOUT = Layout(split_by=("shelf",))
OPEN_CALLS_PARTITION = f"shelf={NULL_PARTITION}"


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that a retried task writes the same value."""
    return F.expr(f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}'")


def build_audit_entries(validated_calls: DataFrame, phase: str) -> DataFrame:
    """Build audit entries for the outcomes of validated calls in a phase that has just ended."""
    entries = validated_calls.selectExpr(*CALL_KEYS, "outcome AS message")
    return entries.withColumns({"phase": F.lit(phase), "logged_at": utc_now()})


def append_audit(warehouse: TableStore, entries: DataFrame) -> None:
    """Append entries that have every audit column except ``id``, creating the log if needed.

    Ids are consecutive within each phase, ordered by time, run and service. Messages already
    logged for the same phase and call are skipped, so retries are idempotent.
    """
    max_id_dfs = []
    if update_audit_summaries(warehouse):
        dedup_keys = ["phase", "message", *CALL_KEYS]
        logged = read_run_messages(warehouse, entries).select(*dedup_keys)
        entries = null_safe_join(entries, logged, dedup_keys, "left_anti")
        unpivot_sql = (
            f"stack(2, '{PRE_LOAD}', last_pre_id, '{POST_LOAD}', last_post_id)"
        )
        max_id_dfs.append(
            warehouse.read(AUDIT_SUMMARY).selectExpr(f"{unpivot_sql} AS (phase, used)")
        )
    with Scratch(warehouse.spark) as scratch:
        sort_columns = ["phase", "logged_at", "sync_id", "service_id"]
        ranked = assign_consecutive_ids(entries, sort_columns, "place", scratch=scratch)
        positions = union_by_name(
            [ranked.selectExpr("phase", "place", "0L AS used"), *max_id_dfs]
        )
        offsets = positions.groupBy("phase").agg(
            F.expr("max(used) + 1 - min(place) AS shift")
        )
        # Safe to broadcast: one row per phase, so at most two rows.
        numbered = ranked.join(F.broadcast(offsets), "phase").selectExpr(
            "*", "place + shift AS id"
        )
        warehouse.append(AUDIT_LOG, numbered.select(*AUDIT_COLUMNS))
    update_audit_summaries(warehouse)


def update_audit_summaries(warehouse: TableStore) -> bool:
    """Apply appends since the last checkpoint to the summaries. Return whether the log exists."""
    if not warehouse.exists(AUDIT_LOG):
        return False
    checkpoint = warehouse.root / "_audit.json"
    last_processed = checkpoint.read_json()["appends"] if checkpoint.exists() else -1
    if pending_loads := [
        number
        for number in warehouse.load_numbers(AUDIT_LOG)
        if number > last_processed
    ]:
        entries = warehouse.read_loads(AUDIT_LOG, pending_loads)
        _add_to_calls(warehouse, entries)
        _add_to_summary(warehouse, entries)
        checkpoint.replace_json({"appends": max(pending_loads)})
    return True


def read_run_messages(warehouse: TableStore, runs: DataFrame) -> DataFrame:
    """Read a superset of the entries logged for these ``sync_id`` values, without timestamps."""
    partitions = CALL_SUMMARY_LAYOUT.partitions_of(
        runs.select(_summary_partition().alias("shelf"))
    )
    return _explode_messages(
        warehouse.read(AUDIT_CALLS, {OPEN_CALLS_PARTITION, *partitions})
    )


def read_open_messages(warehouse: TableStore) -> DataFrame:
    """Read the entries of all calls that are not finalised, without timestamps."""
    return _explode_messages(warehouse.read(AUDIT_CALLS, [OPEN_CALLS_PARTITION]))


def with_logged_state(dated_runs: DataFrame, warehouse: TableStore) -> DataFrame:
    """Advance ``last_sync_id`` to the last finalised run, even for services with no state row."""
    last_applied = warehouse.read(AUDIT_SUMMARY).select("service_id", "last_applied")
    return dated_runs.join(last_applied, "service_id", "left").withColumn(
        "last_sync_id", F.expr("greatest(last_sync_id, last_applied)")
    )


def get_unprocessed_calls(
    validated_calls: DataFrame, audit_log: DataFrame, phases: Sequence[str]
) -> DataFrame:
    """Return the calls that these phases neither completed nor rejected for the same reason."""
    is_processed = f"""call.service_id <=> log.service_id AND call.sync_id <=> log.sync_id AND if(
        log.message = '{OK}',
        log.phase = '{phases[-1]}',
        log.phase = '{phases[0]}' AND log.message = call.outcome)"""
    return validated_calls.alias("call").join(
        audit_log.alias("log"), F.expr(is_processed), "left_anti"
    )


def refusals(audit_log: DataFrame) -> DataFrame:
    """Return the calls whose latest pre-load ``outcome`` is a rejection or a hold."""
    latest_outcome = F.expr("max_by(message, id) AS outcome")
    return (
        audit_log.filter(f"phase = '{PRE_LOAD}'")
        .groupBy(*CALL_KEYS)
        .agg(latest_outcome)
        .filter(f"outcome <> '{OK}'")
    )


def _summary_partition() -> Column:
    return F.expr(f"coalesce(sync_id div {RUNS_PER_PARTITION}, 0)")


def _explode_messages(calls: DataFrame) -> DataFrame:
    return calls.selectExpr(*CALL_KEYS, "inline(messages)")


def _group_messages_by_call(messages: DataFrame) -> DataFrame:
    is_finalised = F.expr(f"any(phase = '{POST_LOAD}' AND message = '{OK}')")
    return messages.groupBy(*CALL_KEYS).agg(
        F.expr("collect_set(struct(phase, id, message)) AS messages"),
        F.when(is_finalised, _summary_partition()).alias("shelf"),
    )


def _add_to_calls(warehouse: TableStore, entries: DataFrame) -> None:
    if not warehouse.exists(AUDIT_CALLS):
        warehouse.create(
            AUDIT_CALLS, _group_messages_by_call(entries), CALL_SUMMARY_LAYOUT
        )
        return
    partitions = {
        OPEN_CALLS_PARTITION,
        *CALL_SUMMARY_LAYOUT.partitions_of(
            entries.select(_summary_partition().alias("shelf"))
        ),
    }
    warehouse.rewrite(
        AUDIT_CALLS,
        partitions,
        lambda existing: _group_messages_by_call(
            union_by_name([_explode_messages(existing), entries])
        ),
    )


def _add_to_summary(warehouse: TableStore, entries: DataFrame) -> None:
    existing_dfs = []
    if warehouse.exists(AUDIT_SUMMARY):
        warehouse.recover(AUDIT_SUMMARY)
        previous_summary = warehouse.read(AUDIT_SUMMARY)
        is_new = (
            f"id > coalesce(if(phase = '{PRE_LOAD}', last_pre_id, last_post_id), 0)"
        )
        entries = null_safe_join(
            entries, previous_summary, ["service_id"], "left"
        ).filter(is_new)
        existing_dfs.append(previous_summary.drop("open_refusals", "oldest_open"))
    increments = entries.selectExpr(
        "service_id",
        "1L AS entries",
        f"if(phase = '{PRE_LOAD}', id, NULL) AS last_pre_id",
        f"if(phase = '{POST_LOAD}', id, NULL) AS last_post_id",
        f"if(phase = '{POST_LOAD}' AND message = '{OK}', sync_id, NULL) AS last_applied",
    )
    open_rejections = (
        warehouse.read(AUDIT_CALLS, [OPEN_CALLS_PARTITION])
        .filter(f"exists(messages, entry -> entry.message <> '{OK}')")
        .selectExpr("service_id", "sync_id AS refused")
    )
    summary = (
        union_by_name([*existing_dfs, increments, open_rejections])
        .groupBy("service_id")
        .agg(
            F.expr("sum(entries) AS entries"),
            *(
                F.max(name).alias(name)
                for name in ("last_pre_id", "last_post_id", "last_applied")
            ),
            F.expr("count(refused) AS open_refusals"),
            F.expr("min(refused) AS oldest_open"),
        )
    )
    warehouse.renew(AUDIT_SUMMARY, summary)
