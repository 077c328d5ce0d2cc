"""Command-line interface for the jobs: ``python -m nightload <command> --help``."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightload.functions.dates import MONTH_NAMES
from nightload.operators.conform import ColumnRule
from nightload.operators.merges import max_row_per_key
from nightload.operators.runs import CALL_KEYS, with_run_date, get_pending_runs
from nightload.plans.audit import AUDIT_SUMMARY, read_run_messages
from nightload.plans.consolidate import consolidate
from nightload.plans.control_edits import edit_control_table
from nightload.plans.drift import repair_drift
from nightload.plans.extract import backfill, run_manifest
from nightload.plans.file_loads import load_csv_files
from nightload.plans.fleet import extract_fleet
from nightload.plans.relayout import balance_table, compute_refresh_stats, relayout
from nightload.plans.reporting_dates import register_reporting_dates
from nightload.plans.run_files import load_run_files
from nightload.plans.seals import seal_runs
from nightload.plans.settings import change_settings, set_zone
from nightload.plans.setup import SETTINGS_TABLES, build_calendar, initial_load, install
from nightload.plans.submit import submit_run
from nightload.plans.sync import (
    SyncJob,
    post_load,
    pre_load,
    recover_rejected_runs,
    run_sync,
)
from nightload.session import build_session
from nightload.sources.catalog import create_views
from nightload.sources.databases import FILE_FORMAT_OPTIONS, Source, open_source
from nightload.sources.landing import RUN_REGISTRY
from nightload.sources.literals import create_literal_df
from nightload.sources.locations import Location
from nightload.sources.manifest import read_manifest
from nightload.sources.store import TableStore
from nightload.specs import REPLICATED_TABLES, TableSpec, parse_table_specs
from nightload.streaming.deliveries import Inbox, Schedule
from nightload.streaming.sync import start_sync


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_ARG = {"type": _pair, "action": "append", "default": []}
_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
OPTIONS = {
    "warehouse": {"required": True, "help": "folder of the warehouse"},
    "landing": {"required": True, "help": "folder of the landing area"},
    "settings": {
        "required": True,
        "help": "folder with services, stores and code_map tables",
    },
    "tables": {
        "help": "JSON file of table settings; by default, the four standard tables' own"
    },
    "report": {
        **_KEY_VALUE_ARG,
        "metavar": "TABLE=MODULE:FUNCTION",
        "help": "report to rebuild",
    },
    "manifest": {"required": True, "help": "JSON manifest file"},
    "keys": {"help": "JSON file that declares primary keys"},
    "source": {
        "required": True,
        "help": "folder of the source's tables, or its JDBC URL",
    },
    "kind": {
        "choices": [*FILE_FORMAT_OPTIONS, "jdbc"],
        "default": "parquet",
        "help": "kind of source",
    },
    "option": {
        **_KEY_VALUE_ARG,
        "metavar": "NAME=VALUE",
        "help": "option for Spark's reader",
    },
    "split-by": {
        **_KEY_VALUE_ARG,
        "metavar": "TABLE=COLUMN",
        "help": "column to divide a JDBC read by",
    },
    "columns": {
        **_KEY_VALUE_ARG,
        "metavar": "TABLE=DDL",
        "help": "types of a CSV or JSON table",
    },
    "requests": {
        "required": True,
        "help": "Parquet table of keys and their new settings",
    },
    "zone": {"required": True, "help": "an IANA name, or an offset such as -06:00"},
    "as-of": {**_DATE_ARG, "help": "the date that DATE() stands for"},
    "first-day": {**_DATE_ARG, "required": True},
    "last-day": {**_DATE_ARG, "required": True},
    "language": {"choices": list(MONTH_NAMES), "default": "es"},
    "extract": {"required": True, "help": "folder of a finished extract"},
    "registry": {"required": True, "help": "folder with the sync_runs table"},
    "service-id": {"required": True},
    "sync-id": {"required": True, "type": int},
    "at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the run's UTC time",
    },
    "files": {"required": True, "help": "folder of landed CSV files"},
    "schema": {
        "required": True,
        "help": "the files' columns, such as 'day DATE, amount INT'",
    },
    "table": {"required": True, "help": "name of the table"},
    "history": {
        "help": "folder with sync_runs and run_tables, to see how services refresh"
    },
    "buckets": {
        "required": True,
        "type": int,
        "help": "how many to divide the services into",
    },
    "key": {
        "required": True,
        "nargs": "+",
        "type": str.lower,
        "help": "columns that name a row",
    },
    "date-column": {
        "required": True,
        "type": str.lower,
        "help": "the column that gives its day",
    },
    "only-service": {
        "help": "the one service whose rows the source holds; by default, all"
    },
    "inbox": {
        "required": True,
        "help": "folder whose sync_runs subfolder gets run markers",
    },
    "checkpoint": {"required": True, "help": "folder for the stream's checkpoint"},
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
    "text": {"required": True, "help": "a Spark SQL query"},
    "name": {
        "required": True,
        "help": "a function in nightload.queries: reports.top_articles",
    },
    "data": {"required": True, "help": "folder of Parquet tables"},
    "output": {
        "help": "new folder to write the result to, instead of showing its first rows"
    },
}
SOURCE_OPTIONS = "source kind option split-by columns"


class Commands:
    """Command handlers: one method per subcommand, sharing the parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    def setup(self) -> None:
        """Create missing control tables and load settings into them."""
        store = self._store("settings")
        table_names = [
            name for name in SETTINGS_TABLES if store.location(name).exists()
        ]
        install(
            self._store("warehouse"), {name: store.read(name) for name in table_names}
        )

    def change_settings(self) -> DataFrame:
        """Upsert service settings, such as time zones, working days and date overrides."""
        requests_df = self.spark.read.parquet(self.args.requests)
        return change_settings(self._store("warehouse"), requests_df)

    def edit_table(self) -> DataFrame:
        """Upsert rows into stores or code_map by primary key."""
        requests_df = self.spark.read.parquet(self.args.requests)
        return edit_control_table(
            self._store("warehouse"), self.args.table, requests_df
        )

    def set_zone(self) -> None:
        """Set the time zone for a service and its store, creating the service if it is missing."""
        service_df = self.spark.range(1).select(
            F.lit(self.args.service_id).alias("service_id")
        )
        set_zone(self._store("warehouse"), service_df, self.args.zone)

    def initial_load(self) -> None:
        """Create missing replicated tables from a source with historical data for all services."""
        history = self.args.history and self._store("history")
        for spec in self._tables():
            initial_load(
                self._store("warehouse"), spec, self._source().read(spec.name), history
            )

    def calendar(self) -> None:
        """Rebuild the day and month dimensions."""
        date_range = self.args.first_day, self.args.last_day
        build_calendar(self._store("warehouse"), date_range, self.args.language)

    def extract(self) -> None:
        """Extract a manifest's active tables to the landing area."""
        args = self.args
        run_manifest(
            args.manifest, self._source(), self._store("landing"), args.as_of, args.keys
        )

    def backfill(self) -> None:
        """Backfill a date range for every active manifest entry that has a date field."""
        date_range = self.args.first_day, self.args.last_day
        for entry in read_manifest(self.spark, self.args.manifest):
            if entry.active and entry.date_field:
                backfill(entry, self._source(), self._store("landing"), *date_range)

    def submit(self) -> None:
        """Register a completed extract as a sync run in the landing area."""
        run_args = self.args.service_id, self.args.sync_id, self.args.at
        submit_run(self._store("extract"), self._store("landing"), *run_args)

    def extract_fleet(self) -> DataFrame:
        """Extract data for each service's latest pending run, using that service's manifest."""
        services_df, stores_df = map(
            self._store("warehouse").read, ("services", "stores")
        )
        pending_df = get_pending_runs(
            with_run_date(
                self._store("registry").read(RUN_REGISTRY), services_df, stores_df
            )
        )
        latest_runs_df = max_row_per_key(pending_df, ["service_id"], ["sync_id"])
        return extract_fleet(
            services_df, latest_runs_df, self._source(), self._store("landing")
        )

    def load_files(self) -> None:
        """Load new CSV files from a directory into a typed table in the landing area."""
        schema = StructType.fromDDL(self.args.schema)
        rules = [
            ColumnRule(field.name, field.dataType.simpleString()) for field in schema
        ]
        load_csv_files(self.args.files, rules, self._store("landing"), self.args.table)

    def sync(self) -> None:
        """Validate, purge, load and finalize every pending run."""
        run_sync(
            self._store("landing"),
            self._store("warehouse"),
            self._tables(),
            self._reports(),
        )

    def recover(self) -> None:
        """Reprocess quarantined runs whose service or time zone has since been fixed."""
        table_stores = self._store("landing"), self._store("warehouse")
        recover_rejected_runs(*table_stores, self._tables(), self._reports())

    def seal(self) -> None:
        """Mark a run's CSV files as complete, so that missing or corrupt files block the run."""
        seal_runs(self._store("landing"), self._call())

    def pre_load(self) -> DataFrame:
        """Purge the rows that a run is about to reload."""
        pre_load(
            self._store("landing"),
            self._store("warehouse"),
            self._tables(),
            self._call(),
        )
        return self._logged()

    def load_run(self) -> DataFrame:
        """Load a run's new CSV files into the warehouse, between pre-load and post-load."""
        table_stores = self._store("landing"), self._store("warehouse")
        return load_run_files(*table_stores, self._tables(), self._call())

    def post_load(self) -> DataFrame:
        """Mark a run as loaded and rebuild its service's reports."""
        post_load(
            self._store("landing"),
            self._store("warehouse"),
            self._call(),
            self._reports(),
        )
        return self._logged()

    def stream(self) -> None:
        """Sync each run as its marker arrives."""
        table_stores = self._store("landing"), self._store("warehouse")
        job = SyncJob(*table_stores, self._tables(), self._reports())
        markers_df = Inbox(self.spark, self.args.inbox).stream(RUN_REGISTRY)
        start_sync(
            markers_df, job, Schedule(self.args.checkpoint, self.args.every)
        ).awaitTermination()

    def status(self) -> DataFrame:
        """Show each service's last applied run and open rejection count, highest count first."""
        summary_df = self._store("warehouse").read(AUDIT_SUMMARY)
        return summary_df.orderBy(F.desc("open_refusals"), "service_id")

    def repair(self) -> DataFrame:
        """Reconcile a table with its source, reloading the dates that differ."""
        args = self.args
        table_stores = (self._store("landing"), self._store("warehouse"))
        comparison_args = args.table, args.key, args.date_column, args.only_service
        return repair_drift(
            self._source().read(args.table), *table_stores, *comparison_args
        )

    def relayout(self) -> None:
        """Rewrite a stored table using its currently configured layout."""
        relayout(self._store("warehouse"), self.args.table, self._table().layout)

    def balance(self) -> None:
        """Rewrite a stored table, bucketing its services by size and refresh pattern."""
        warehouse = self._store("warehouse")
        refresh_stats = None
        if self.args.history:
            services_df = warehouse.read("services")
            refresh_stats = compute_refresh_stats(
                self._store("history"), self._table(), services_df
            )
        balance_table(warehouse, self.args.table, self.args.buckets, refresh_stats)

    def consolidate(self) -> None:
        """Consolidate a table's rows by chain into <table>_by_chain."""
        warehouse = self._store("warehouse")
        table_name = self.args.table
        input_dfs = map(warehouse.read, (table_name, "services", "stores"))
        consolidate(*input_dfs, warehouse, f"{table_name}_by_chain")

    def sql(self) -> DataFrame:
        """Run a SQL query against the warehouse, with the reporting-date functions registered."""
        warehouse = self._store("warehouse")
        create_views(warehouse)
        register_reporting_dates(warehouse)
        return self.spark.sql(self.args.text)

    def query(self) -> DataFrame:
        """Run a predefined query against a directory of tables."""
        module, _, function = self.args.name.rpartition(".")
        return resolve_name(f"nightload.queries.{module}:{function}")(
            self.spark, self.args.data
        )

    def _store(self, option: str) -> TableStore:
        return TableStore(self.spark, getattr(self.args, option))

    def _source(self) -> Source:
        args = self.args
        settings = dict(args.option), dict(args.split_by), dict(args.columns)
        return open_source(self.spark, args.kind, args.source, *settings)

    def _tables(self) -> Sequence[TableSpec]:
        if not self.args.tables:
            return REPLICATED_TABLES
        return parse_table_specs(Location(self.spark, self.args.tables).read_text())

    def _table(self) -> TableSpec:
        name = self.args.table
        return next(
            (spec for spec in self._tables() if spec.name == name), TableSpec(name)
        )

    def _reports(self) -> dict[str, Callable]:
        return {table: resolve_name(function) for table, function in self.args.report}

    def _call(self) -> DataFrame:
        run_key = {"service_id": self.args.service_id, "sync_id": self.args.sync_id}
        return create_literal_df(
            self.spark, [run_key], "service_id STRING, sync_id BIGINT"
        )

    def _logged(self) -> DataFrame:
        return read_run_messages(self._store("warehouse"), self._call()).join(
            self._call(), CALL_KEYS, "semi"
        )


COMMANDS = {
    Commands.setup: "settings warehouse",
    Commands.change_settings: "requests warehouse output",
    Commands.edit_table: "table requests warehouse output",
    Commands.set_zone: "warehouse service-id zone",
    Commands.initial_load: f"{SOURCE_OPTIONS} tables warehouse history",
    Commands.calendar: "warehouse first-day last-day language",
    Commands.extract: f"manifest keys {SOURCE_OPTIONS} as-of landing",
    Commands.backfill: f"manifest {SOURCE_OPTIONS} first-day last-day landing",
    Commands.submit: "extract landing service-id sync-id at",
    Commands.extract_fleet: f"warehouse registry {SOURCE_OPTIONS} landing output",
    Commands.load_files: "files schema landing table",
    Commands.sync: "landing warehouse tables report",
    Commands.recover: "landing warehouse tables report",
    Commands.seal: "landing service-id sync-id",
    Commands.pre_load: "landing warehouse tables service-id sync-id output",
    Commands.load_run: "landing warehouse tables service-id sync-id output",
    Commands.post_load: "landing warehouse report service-id sync-id output",
    Commands.stream: "inbox landing warehouse tables report checkpoint every",
    Commands.status: "warehouse output",
    Commands.repair: f"{SOURCE_OPTIONS} landing warehouse table key date-column only-service output",
    Commands.relayout: "warehouse tables table",
    Commands.balance: "warehouse tables table buckets history",
    Commands.consolidate: "warehouse table",
    Commands.sql: "warehouse text output",
    Commands.query: "name data output",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="nightload")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for method, options in COMMANDS.items():
        name = method.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(method=method)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)

    result_df = args.method(Commands(build_session(), args))
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(truncate=False)
