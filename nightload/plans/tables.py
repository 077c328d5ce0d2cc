"""Single-table write operations that rewrite as little data as possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.operators.joins import null_safe_join
from nightload.operators.merges import (
    max_row_per_key,
    has_null,
    replace_groups,
    union_by_name,
    upsert,
)
from nightload.operators.ordered import OrderBy, assign_consecutive_ids
from nightload.operators.refresh import NULL_KEY
from nightload.operators.runs import CALL_KEYS
from nightload.sources.layouts import Layout
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore


def quarantine_of(name: str) -> str:
    """Return the name of the table storing rows rejected from ``name``, with their ``reason``."""
    return f"{name}_quarantine"


def misfits_of(name: str) -> str:
    """Return the quarantine table name for rows incompatible with the schema of table ``name``."""
    return quarantine_of(f"{name}_misfit")


def as_misfits(refused: DataFrame) -> DataFrame:
    """Serialise rejected rows to JSON ``content``, keeping call keys and ``reason`` as columns."""
    payload_columns = (
        f"`{column}`"
        for column in refused.columns
        if column not in (*CALL_KEYS, "reason")
    )
    return refused.select(
        *CALL_KEYS, F.to_json(F.struct(*payload_columns)).alias("content"), "reason"
    )


def quarantine(store: TableStore, name: str, refused: DataFrame) -> None:
    """Append rejected rows to a table's quarantine, skipping those already present."""
    if store.exists(quarantine_of(name)):
        stored_df = union_by_name([refused.limit(0), store.read(quarantine_of(name))])
        refused = refused.exceptAll(stored_df.select(*refused.columns))
        if refused.isEmpty():
            return
    store.append(quarantine_of(name), refused)


def publish_groups(
    store: TableStore,
    name: str,
    groups: DataFrame,
    rows: DataFrame,
    layout: Layout | None = None,
) -> None:
    """Overwrite the given ``groups`` (e.g. services) with ``rows``, leaving others unchanged.

    ``groups`` must not contain duplicates.
    """
    if not store.exists(name):
        store.replace(name, rows, layout or Layout.hashed(*groups.columns))
    else:
        partitions = _find_affected_partitions(store, name, groups, rows)
        store.rewrite(
            name, partitions, lambda stored_df: replace_groups(stored_df, groups, rows)
        )


def publish_upsert(
    store: TableStore,
    name: str,
    incoming_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    layout: Layout | None = None,
) -> None:
    """Upsert into a table, rewriting only the partitions of the incoming keys.

    Incoming rows with a null key column are quarantined, skipping those already in quarantine.
    """
    quarantine(
        store,
        name,
        incoming_df.filter(has_null(key)).withColumn("reason", F.lit(NULL_KEY)),
    )
    valid_df = incoming_df.filter(~has_null(key))
    if not store.exists(name):
        store.replace(
            name,
            max_row_per_key(valid_df, key, order_by),
            layout or Layout.hashed(*key),
        )
    else:
        partitions = _find_affected_partitions(
            store, name, valid_df.select(*key), valid_df
        )
        store.rewrite(
            name,
            partitions,
            lambda stored_df: upsert(stored_df, valid_df, key, order_by),
        )


def publish_max_per_key(
    store: TableStore,
    name: str,
    incoming_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    layout: Layout | None = None,
) -> None:
    """Merge incoming rows into a table, keeping the greatest row per key by ``order_by``.

    The merge is idempotent and order-independent.
    """
    if not store.exists(name):
        deduplicated_df = max_row_per_key(incoming_df, key, order_by)
        store.replace(name, deduplicated_df, layout or Layout.hashed(*key))
    else:
        partitions = _find_affected_partitions(
            store, name, incoming_df.select(*key), incoming_df
        )
        store.rewrite(
            name,
            partitions,
            lambda stored_df: max_row_per_key(
                union_by_name([stored_df, incoming_df]), key, order_by
            ),
        )


def _find_affected_partitions(
    store: TableStore, name: str, keys: DataFrame, rows: DataFrame
) -> set[str]:
    """Return the partitions that contain ``keys``, or will once ``rows`` are written.

    Falls back to a column-pruned table scan if the keys alone don't determine the partitions.
    """
    partition_columns = store.layout(name).decided_by
    if set(partition_columns) <= set(keys.columns):
        return store.partitions_of(name, keys)
    matched_df = null_safe_join(store.read(name), keys, keys.columns, "left_semi")
    return store.partitions_of(
        name, union_by_name([matched_df, rows]).select(*partition_columns)
    )


def append_with_ids(
    store: TableStore, name: str, rows: DataFrame, order_by: OrderBy, id_column: str
) -> None:
    """Append rows with consecutive ids, starting after the table's current maximum."""
    max_id = (
        store.read(name).agg(F.max(id_column)).first()[0]
        if store.exists(name)
        else None
    )
    with Scratch(store.spark) as scratch:
        store.append(
            name,
            assign_consecutive_ids(
                rows, order_by, id_column, (max_id or 0) + 1, scratch
            ),
        )


def append_with_schema_evolution(
    landing: TableStore, warehouse: TableStore, name: str
) -> list[str]:
    """Append a landed table whose columns may differ from the warehouse table's.

    Columns are matched by name, ignoring case and order. Columns missing on either side are read
    as null, so existing files aren't rewritten. Returns the names of the added columns.
    """
    landed_df = landing.discover(name)
    stored_columns = {
        column.lower(): column for column in warehouse.discover(name).columns
    }
    landed_columns = [column.lower() for column in landed_df.columns]
    warehouse.append(
        name,
        landed_df.toDF(
            *(stored_columns.get(column, column) for column in landed_columns)
        ),
    )
    return [column for column in landed_columns if column not in stored_columns]
