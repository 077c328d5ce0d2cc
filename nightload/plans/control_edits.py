"""Upsert into the stores and code map tables after setup, enforcing their primary keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.functions.text import folded, trim_to_null
from nightload.functions.zones import resolve_time_zone
from nightload.operators.conform import conform
from nightload.operators.ordered import assign_consecutive_ids
from nightload.plans.settings import SYNC_STATE_COLUMNS
from nightload.plans.setup import (
    MAX_LENGTHS,
    DUPLICATE_KEY,
    REQUIRED_COLUMNS,
    get_settings_rules,
)
from nightload.plans.tables import quarantine
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore

PRIMARY_KEYS = {"stores": ["service_id"], "code_map": ["kind", "code"]}
INVALID = "invalid"
UPDATED = "updated"
ADDED = "added"


def primary_key(name: str) -> Column:
    """Return a control table's primary key as a struct, with kinds and codes normalised."""
    to_key_column = folded if name == "code_map" else F.col
    return F.struct(
        *(to_key_column(column).alias(column) for column in PRIMARY_KEYS[name])
    )


def edit_control_table(
    warehouse: TableStore, name: str, requests: DataFrame
) -> DataFrame:
    """Upsert the requested rows into ``stores`` or ``code_map``.

    A request has the table's key and the columns to set. It is ``invalid`` if a value is null, too
    long or an unknown time zone, or if it would insert a row without a required column. Valid
    requests are deduplicated by key: the one with the lowest values is applied and the rest are
    marked ``repeated key``. Invalid and duplicate requests are quarantined with their reason.
    Inserted rows get the setup defaults, and new codes get the next ``map_id`` values in key order.
    The operation is idempotent.

    Returns:
        Each distinct request with its ``outcome``, which is ``updated`` or ``added`` if applied.
    """
    if name not in PRIMARY_KEYS:
        raise ValueError(f"only {' and '.join(PRIMARY_KEYS)} are edited this way")
    warehouse.recover(name)
    rows = warehouse.read(name)
    key_columns = PRIMARY_KEYS[name]
    scratch = Scratch(warehouse.spark)
    value_columns = [column for column in requests.columns if column not in key_columns]
    if invalid_columns := set(value_columns) - (
        set(rows.columns) - SYNC_STATE_COLUMNS - {"map_id"}
    ):
        raise ValueError(f"these are no settings of {name}: {sorted(invalid_columns)}")
    cast_columns = (
        F.col(column).cast(rows.schema[column].dataType)
        for column in [*key_columns, *value_columns]
    )
    validated = scratch.save(
        _validate_requests(
            name, requests.select(*cast_columns).distinct(), rows, scratch
        )
    )
    rejected = validated.filter("reason IS NOT NULL").select(
        *key_columns, *value_columns, "reason"
    )
    quarantine(warehouse, f"{name}_requests", rejected)

    updates = validated.filter(F.col("outcome") == UPDATED).select(
        "key", F.struct("*").alias("new")
    )
    existing = rows.withColumn("key", primary_key(name)).join(updates, "key", "left")
    existing = existing.withColumns(
        {column: F.coalesce(f"new.{column}", column) for column in value_columns}
    )
    inserts = validated.filter(F.col("outcome") == ADDED).select(
        *key_columns, *value_columns
    )
    if "map_id" in rows.columns:
        max_id = rows.select(F.max("map_id")).first()[0] or 0
        inserts = assign_consecutive_ids(
            inserts, key_columns, "map_id", max_id + 1, scratch
        )
    inserts = conform(inserts, get_settings_rules(name)).accepted
    merged = scratch.save(existing.select(*rows.columns).unionByName(inserts))
    if not merged.exceptAll(rows).isEmpty():
        warehouse.renew(name, merged)
    return validated.select(*key_columns, *value_columns, "outcome")


def _validate_requests(
    name: str, requests: DataFrame, rows: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add each request's ``key``, its ``outcome``, and the ``reason`` if it is rejected."""
    existing_keys = rows.select(
        primary_key(name).alias("key"), F.lit(True).alias("known")
    ).distinct()
    keyed_requests = requests.withColumn("key", primary_key(name)).join(
        existing_keys, "key", "left"
    )
    missing_required = sorted(
        REQUIRED_COLUMNS.intersection(rows.columns).difference(requests.columns)
    )
    validated = scratch.save(
        keyed_requests.withColumn(
            "flaw", _validation_error(name, requests.columns, missing_required)
        )
    )

    sort_key = F.struct(*sorted(requests.columns, key=PRIMARY_KEYS[name].__contains__))
    min_per_key = (
        validated.filter("flaw IS NULL")
        .groupBy("key")
        .agg(F.min(sort_key).alias("lowest"))
    )
    duplicate_reason = F.when(sort_key > F.col("lowest"), DUPLICATE_KEY)
    upsert_outcome = F.when(F.col("known"), UPDATED).otherwise(ADDED)
    return validated.join(scratch.save(min_per_key), "key", "left").select(
        *requests.columns,
        "key",
        F.coalesce(
            F.when(F.isnotnull("flaw"), INVALID), duplicate_reason, upsert_outcome
        ).alias("outcome"),
        F.coalesce("flaw", duplicate_reason).alias("reason"),
    )


def _validation_error(
    name: str, columns: list[str], missing_required: list[str]
) -> Column:
    errors = [F.when(F.isnull(column), f"{column} missing") for column in columns]
    errors += [
        F.when(F.length(F.rtrim(column)) > max_length, f"{column} too long")
        for column, max_length in MAX_LENGTHS[name].items()
        if column in columns
    ]
    if "timezone" in columns:
        zone = trim_to_null("timezone")
        errors.append(
            F.when(
                zone.isNotNull() & resolve_time_zone(zone).isNull(), "unknown time zone"
            )
        )
    return F.coalesce(
        *errors, *(F.when(F.isnull("known"), f"{c} missing") for c in missing_required)
    )
