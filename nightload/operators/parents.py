"""Find the parent keys whose child rows each run purges, when many runs are applied at once.

A run purges children based on the parent state left by earlier runs. Each parent version therefore
has a validity interval, from the run that inserts it to the first run that removes it. A child's
purge windows apply only within that interval, and a cascade deletes the children at both ends.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.operators.joins import as_of_join, null_safe_join
from nightload.operators.merges import union_by_name
from nightload.operators.runs import CALL_KEYS
from nightload.operators.slices import AFTER_ALL_RUNS, BEFORE_ALL_RUNS, windows_by_day
from nightload.sources.scratch import Scratch
from nightload.specs import TableSpec

DAY_JOIN_KEYS = ["service_id", "_day"]
# Maximum number of policies per service to collect into an array and compare with each parent row.
MAX_LISTED_POLICIES = 512


def find_parent_keys_in_window(
    parent: TableSpec,
    rows: DataFrame,
    parent_policies: DataFrame,
    child_policies: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Return parent keys with the ``sync_id`` of the latest runs whose child window contains them.

    Args:
        rows: Every row version of the parent table, with the ``_run`` that inserts it.
        parent_policies: ``service_id``, ``sync_id``, ``_mode``, ``_as_of`` and ``_days`` of the
            runs that include the parent table.
        child_policies: The same columns for the child table.
    """
    child_windows = child_policies.filter("_mode = 'window'").withColumn(
        "of_child", F.lit(True)
    )
    parent_purges = parent_policies.filter("_mode IN ('full', 'window')")
    policies = union_by_name(
        [child_windows, parent_purges.withColumn("of_child", F.lit(False))]
    )
    is_within_limit = (
        F.count("*").over(Window.partitionBy("service_id")) <= MAX_LISTED_POLICIES
    )
    policy_struct = F.expr(
        "struct(sync_id, of_child, _mode = 'full' AS whole, _as_of, _days)"
    )
    run_lists = scratch.save(
        policies.withColumn("entry", F.when(is_within_limit, policy_struct))
        .groupBy("service_id")
        .agg(
            F.collect_list("entry").alias("runs"),
            F.expr("any(of_child) AS is_windowed"),
        )
        .filter("is_windowed")
    )
    versions = _versions(parent, rows)
    services_over_limit = run_lists.filter("size(runs) = 0")
    matches = [_match_windows_by_run_list(versions, run_lists.filter("size(runs) > 0"))]
    if not services_over_limit.isEmpty():
        fallback_inputs = (
            df.join(services_over_limit, "service_id", "left_semi")
            for df in (versions, policies)
        )
        matches.append(_match_windows_by_day(*fallback_inputs, scratch))
    return union_by_name(matches).select("service_id", "key.*", "sync_id")


def _match_windows_by_run_list(versions: DataFrame, run_lists: DataFrame) -> DataFrame:
    """Match each version to the latest child window containing it, using one join to ``runs``."""
    is_in_window = "day -> datediff(run._as_of, day) BETWEEN 0 AND run._days"
    matching_runs_sql = f"filter(runs, run -> run.sync_id > born AND (run.whole OR exists(spots, {is_in_window})))"
    newest_first = Window.partitionBy("service_id", "key").orderBy(F.desc("born"))
    next_version_run = F.min("born").over(
        newest_first.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions.join(run_lists, "service_id")
        .withColumn("hits", F.expr(matching_runs_sql))
        .selectExpr(
            "service_id",
            "key",
            "born",
            "array_min(filter(hits, run -> NOT run.of_child).sync_id) AS purged",
            "filter(hits, run -> run.of_child).sync_id AS windows",
        )
        .withColumn("died", F.least("purged", next_version_run, F.lit(AFTER_ALL_RUNS)))
        .selectExpr(
            "service_id",
            "key",
            "array_max(filter(windows, id -> id <= died)) AS sync_id",
        )
        .filter("sync_id IS NOT NULL")
    )


def _match_windows_by_day(
    versions: DataFrame, policies: DataFrame, scratch: Scratch
) -> DataFrame:
    """Match versions to child windows by day, for any number of runs.

    Needs more shuffles than ``_match_windows_by_run_list``, but doesn't compare each version with
    every run.
    """
    versions = scratch.save(versions)
    version_days = versions.withColumn("_day", F.explode("spots"))
    windows = scratch.save(windows_by_day(version_days, policies))
    child_windows = windows.filter("of_child")

    candidates = version_days.join(
        child_windows.select(*DAY_JOIN_KEYS).distinct(), DAY_JOIN_KEYS, "left_semi"
    )
    removals = [
        policies.filter("_mode = 'full'").select(*CALL_KEYS),
        windows.filter("NOT of_child").selectExpr(*CALL_KEYS, "_day AS spot"),
        _get_delivered_keys(versions),
    ]
    validity_intervals = scratch.save(
        _with_removal_run(candidates, union_by_name(removals))
    )
    matches = as_of_join(
        validity_intervals,
        child_windows,
        DAY_JOIN_KEYS,
        "died",
        "sync_id",
        forward=False,
    )
    return matches.filter("sync_id > born").select("service_id", "key", "sync_id")


def find_key_changes(
    table: TableSpec,
    rows: DataFrame,
    policies: DataFrame,
    cleared_parents: DataFrame | None,
    scratch: Scratch,
) -> DataFrame:
    """Return each key with the ``sync_id`` of every run that inserts or removes one of its rows.

    ``rows`` and ``policies`` are as for ``find_parent_keys_in_window``. If the table is itself a
    child, ``cleared_parents`` contains its foreign keys with the runs that purge their rows.
    """
    versions = _versions(table, rows)
    if table.parent:
        purges = cleared_parents.select(
            *CALL_KEYS, F.struct(*table.foreign_key).alias("spot")
        )
    else:
        windows = windows_by_day(
            versions.withColumn("_day", F.explode("spots")), policies
        )
        purges = windows.selectExpr(*CALL_KEYS, "_day AS spot")
    full_purges = policies.filter("_mode = 'full'").select(*CALL_KEYS)
    purges = scratch.save(union_by_name([purges, full_purges]).distinct())
    inserts = scratch.save(_get_delivered_keys(versions))
    version_scopes = versions.withColumn(
        "spot", F.explode(F.expr("array_append(spots, NULL)"))
    )
    purge_candidates = null_safe_join(
        version_scopes, purges, ["service_id", "spot"], "left_semi"
    ).drop("spot")
    deletes = _with_removal_run(
        scratch.save(purge_candidates), union_by_name([purges, inserts])
    )
    deletes = deletes.filter(f"died < {AFTER_ALL_RUNS}").withColumnRenamed(
        "died", "sync_id"
    )
    return scratch.save(
        union_by_name([inserts, deletes]).select(*CALL_KEYS, "key.*").distinct()
    )


def _versions(table: TableSpec, rows: DataFrame) -> DataFrame:
    """Return each row's ``key``, its inserting run (``born``) and its purge scopes (``spots``).

    A purge scope is the day of one of the row's date columns or, for a child row, its foreign key.
    """
    dates_sql = ", ".join(
        ["date(NULL)", *(f"to_date(`{column}`)" for column in table.date_columns)]
    )
    days = F.expr(f"array_distinct(array_compact(array({dates_sql})))")
    purge_scopes = F.array(F.struct(*table.foreign_key)) if table.parent else days
    key = F.struct(*table.key).alias("key")
    return rows.select(
        "service_id", key, F.expr("_run AS born"), purge_scopes.alias("spots")
    )


def _get_delivered_keys(versions: DataFrame) -> DataFrame:
    delivered = versions.filter(f"born > {BEFORE_ALL_RUNS}")
    return delivered.selectExpr("service_id", "born AS sync_id", "key")


def _with_removal_run(versions: DataFrame, removals: DataFrame) -> DataFrame:
    """Add ``died``, the first subsequent run that removes each version.

    A removal targets a purge scope (``spot``), a ``key`` or, if neither is set, all of the
    service's rows.
    """
    slices_sql = """transform(array_append(spots, NULL), spot -> struct(spot, NULL AS key))
                || array(struct(NULL AS spot, key))"""
    version_slices = versions.withColumn("slice", F.explode(F.expr(slices_sql)))
    removal_events = removals.selectExpr(
        "service_id", "struct(spot, key) AS slice", "sync_id AS died"
    )
    return (
        as_of_join(
            version_slices,
            removal_events,
            ["service_id", "slice"],
            "born",
            "died",
            forward=True,
        )
        .groupBy(*versions.columns)
        .agg(F.expr(f"coalesce(min(died), {AFTER_ALL_RUNS}) AS died"))
    )
