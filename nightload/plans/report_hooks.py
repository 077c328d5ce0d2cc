"""Post-sync hooks that rebuild user-registered reports."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from nightload.plans.tables import publish_groups
from nightload.sources.layouts import Layout
from nightload.sources.store import TableStore

# A report takes the warehouse and the updated ``services`` rows of the synced services.
# It returns its rows for those services, including a ``service_id`` column.
Report = Callable[[TableStore, DataFrame], DataFrame]


def rebuild_reports(
    warehouse: TableStore,
    runs: DataFrame,
    reports: Mapping[str, Report],
    layout: Layout,
) -> None:
    """Overwrite each report table's rows for the services in ``runs``.

    Reports run in the given order, so a report can read the output of an earlier one. ``layout``
    is applied when a report's table is first written.
    """
    if not reports:
        return
    run_service_ids = runs.select("service_id").distinct()
    synced_services = warehouse.read("services").join(
        run_service_ids, "service_id", "left_semi"
    )
    synced_ids = synced_services.select("service_id")
    for name, report in reports.items():
        report_df = report(warehouse, synced_services).join(
            synced_ids, "service_id", "left_semi"
        )
        publish_groups(warehouse, name, synced_ids, report_df, layout)
