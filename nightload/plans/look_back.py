"""Nightly lookback sync of a single central table from the source to the warehouse."""

from pyspark.sql import DataFrame

from nightload.functions.policies import LOOKBACK_DAYS
from nightload.operators.purges import replace_window, filter_to_window
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore
from nightload.specs import TableSpec


def sync_look_back(
    source: DataFrame,
    table: TableSpec,
    runs: DataFrame,
    landing: TableStore,
    warehouse: TableStore,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Extract each service's lookback window to the landing area and replace it in the warehouse.

    ``runs`` has one row per service, with its ``run_date``. The extract and the purge both use that
    date; if either used the system clock, a run around midnight would lose a day of data.
    """
    warehouse.recover(table.name)
    with Scratch(warehouse.spark) as scratch:
        windows = scratch.save(
            runs.selectExpr(
                "service_id", "run_date AS sync_date", f"{lookback_days:d} AS days"
            )
        )
        landing.replace(
            table.name, filter_to_window(source, windows, table.date_columns)
        )
        batch = landing.read(table.name)
        rows_to_purge = filter_to_window(
            warehouse.read(table.name), windows, table.date_columns
        )
        warehouse.rewrite(
            table.name,
            warehouse.layout(table.name).partitions_of(
                rows_to_purge.unionByName(batch)
            ),
            lambda existing: replace_window(
                existing, batch, windows, table.date_columns
            ),
        )
