"""Initialize a warehouse: create control tables, run initial loads and build the calendar."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightload.functions.dates import EPOCH
from nightload.functions.workdays import DateRange
from nightload.operators.calendars import (
    day_dimension,
    month_dimension,
    seed_working_days,
    working_day_entries,
)
from nightload.operators.conform import ColumnRule, Conformed, conform
from nightload.operators.merges import max_row_per_key, union_by_name
from nightload.operators.runs import CALL_KEYS
from nightload.plans.audit import AUDIT_LOG
from nightload.plans.relayout import compute_refresh_stats, isolate_full_refreshes
from nightload.plans.reporting_dates import LOAD_HISTORY
from nightload.plans.tables import quarantine_of
from nightload.schemas import SCHEMAS
from nightload.session import run_concurrently
from nightload.sources.literals import create_literal_df
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore
from nightload.specs import TableSpec

SETTINGS_TABLES = ("services", "stores", "code_map")
# Maximum length of each string setting, in characters.
MAX_LENGTHS = {
    "services": {
        "service_id": 36,
        "timezone": 64,
        "service_day": 10,
        "company": 10,
        "service_name": 100,
        "group_name": 100,
        "merge_target": 255,
    },
    "stores": {
        "service_id": 36,
        "store": 10,
        "timezone": 64,
        "service_day": 10,
        "store_name": 100,
        "group_name": 100,
    },
    "code_map": {"kind": 20, "code": 255, "label1": 255, "label2": 255},
}
REQUIRED_COLUMNS = {"service_id", "store", "kind", "code"}
DUPLICATE_KEY = "repeated key"
# Default values, as SQL expressions, for columns that a settings table may omit.
DEFAULTS = {
    "service_day": "'today'",
    "applied": "0",
    "changed_at": f"timestampadd(MICROSECOND, unix_micros(current_timestamp()), {EPOCH})",
}
# Tables that are created empty and populated by jobs.
OUTPUT_TABLES = {
    LOAD_HISTORY: SCHEMAS[LOAD_HISTORY],
    "named_dates": "service_id STRING, tag STRING, named_date DATE",
    "named_months": "service_id STRING, tag STRING, named_year SMALLINT, named_month SMALLINT",
    AUDIT_LOG: """phase STRING, id BIGINT, message STRING, logged_at TIMESTAMP_NTZ,
                  service_id STRING, sync_id BIGINT""",
}


def get_settings_rules(table: str) -> list[ColumnRule]:
    """Return the column validation rules for ``services``, ``stores`` or ``code_map``."""
    return [
        ColumnRule(
            field.name,
            field.dataType.simpleString(),
            required=field.name in REQUIRED_COLUMNS,
            max_length=MAX_LENGTHS[table].get(field.name),
            default=DEFAULTS.get(field.name, "NULL"),
        )
        for field in StructType.fromDDL(SCHEMAS[table])
    ]


def install(warehouse: TableStore, settings: Mapping[str, DataFrame]) -> None:
    """Create any missing control tables, leaving existing tables unchanged.

    ``settings`` may provide rows for ``services``, ``stores`` and ``code_map``. Rows that violate a
    constraint are quarantined. For a duplicate ``service_id``, the row with the latest sync state
    is kept and the rest are quarantined.
    """
    steps = [
        partial(_load_settings, warehouse, name, settings.get(name))
        for name in SETTINGS_TABLES
    ]
    run_concurrently(
        warehouse.spark, [*steps, partial(create_output_tables, warehouse)]
    )
    flat_tables = flatten_settings(warehouse.read("services"))
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.create, *table) for table in flat_tables.items()],
    )


def create_output_tables(warehouse: TableStore) -> None:
    """Create any missing job output tables as empty tables."""
    empty_tables = {
        name: create_literal_df(warehouse.spark, [], ddl)
        for name, ddl in OUTPUT_TABLES.items()
    }
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.create, *table) for table in empty_tables.items()],
    )


def flatten_settings(services: DataFrame) -> dict[str, DataFrame]:
    """Flatten the working days and date overrides in ``services`` into tables for reports to join.

    ``services`` is the single source of truth: these tables are rebuilt whenever settings change.
    """
    overrides = services.selectExpr(
        "service_id", "posexplode(date_overrides) AS (place, entry)"
    )
    return {
        "business_days": seed_working_days(working_day_entries(services), services),
        "date_overrides": overrides.selectExpr(
            "service_id", "place + 1 AS entry_no", "entry.*"
        ),
    }


def _load_settings(warehouse: TableStore, name: str, rows: DataFrame | None) -> None:
    if warehouse.exists(name):
        return
    if rows is None:
        rows = create_literal_df(warehouse.spark, [], SCHEMAS[name])
    conformed = conform(rows, get_settings_rules(name))
    if "service_id" in conformed.accepted.columns:
        conformed = _deduplicate_by_service(conformed)
    # Create the settings table last: once it exists, rerunning setup skips both writes.
    warehouse.replace(quarantine_of(name), conformed.rejected)
    warehouse.create(name, conformed.accepted)


def _deduplicate_by_service(conformed: Conformed) -> Conformed:
    latest = max_row_per_key(conformed.accepted, ["service_id"], ["last_sync_id"])
    cast_columns = (
        F.col(name).cast(dtype)
        for name, dtype in conformed.rejected.dtypes
        if name in latest.columns
    )
    duplicates = conformed.accepted.exceptAll(latest).select(
        *cast_columns,
        F.lit("service_id").alias("bad_column"),
        F.lit(DUPLICATE_KEY).alias("reason"),
    )
    return Conformed(latest, union_by_name([conformed.rejected, duplicates]))


def initial_load(
    warehouse: TableStore,
    table: TableSpec,
    rows: DataFrame,
    history: TableStore | None = None,
) -> None:
    """Create a replicated table from a snapshot of all services' rows, if it does not exist.

    If a run ``history`` is given and the table is bucketed, services with full refreshes are
    assigned to reserved buckets.
    """
    rows = rows.toDF(*map(str.lower, rows.columns))
    sync_id_sql = "sync_id" if "sync_id" in rows.columns else "bigint(NULL) AS sync_id"
    data_columns = (f"`{column}`" for column in rows.columns if column not in CALL_KEYS)
    with Scratch(warehouse.spark) as scratch:
        layout = table.layout
        if history and layout.service_buckets > 1:
            layout = isolate_full_refreshes(
                layout, compute_refresh_stats(history, table), scratch
            )
        warehouse.create(
            table.name,
            rows.selectExpr("service_id", sync_id_sql, *data_columns),
            layout,
        )


def build_calendar(
    warehouse: TableStore, span: DateRange, language: str = "es"
) -> None:
    """Overwrite the ``days`` table with the dates in ``span``, and rebuild ``months`` from it."""
    warehouse.replace("days", day_dimension(warehouse.spark, *span, language))
    warehouse.replace("months", month_dimension(warehouse.read("days")))
