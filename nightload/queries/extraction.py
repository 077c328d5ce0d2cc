"""Extracts driven by the manifests in ``manifests/`` and by per-service manifests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.operators import manifests
from nightload.operators.extraction import extract
from nightload.operators.merges import max_row_per_key, union_by_name
from nightload.operators.runs import CALL_KEYS
from nightload.plans.extract import backfill, run_manifest, snapshot_table
from nightload.plans.fleet import extract_fleet
from nightload.plans.tables import quarantine_of
from nightload.queries.common import dated_runs, get_settings_path
from nightload.reports.profiles import profile_table
from nightload.sources.databases import DataFrameSource, open_source
from nightload.sources.dataset import Dataset
from nightload.sources.manifest import ManifestEntry, read_manifest
from nightload.sources.scratch import Scratch


def erp_master_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the master tables in full to the landing zone and profile them."""
    landing = Scratch(spark).store("landing")
    source = shop_source(Dataset(spark, data_dir))
    tables = run_manifest(get_settings_path("masters.json"), source, landing)
    return union_by_name(
        profile_table(landing.read(name)).selectExpr(f"'{name}' AS table_name", "*")
        for name in tables
    )


def erp_transaction_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the manifest's columns of document headers and lines, and union the landed rows."""
    landing = Scratch(spark).store("landing")
    source = open_source(spark, "parquet", data_dir)
    keys_path = get_settings_path("primary_keys.json")
    run_manifest(get_settings_path("documents.json"), source, landing, keys=keys_path)
    landed = union_by_name(
        landing.read(name).selectExpr(
            f"'{name}' AS table_name", f"{id_column} AS row_id", "*"
        )
        for name, id_column in (
            ("ticket_headers", "ticket_id"),
            ("ticket_lines", "line_id"),
        )
    )
    id_columns = ["table_name", "row_id", "ticket_id", "line_id", "service_id"]
    return landed.select(
        *id_columns, "folio", "sale_date", "article_id", "units", "net_amount"
    )


def pos_lookback_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the POS lookback window as of 2020-12-31 and return the landed POS rows."""
    landing = Scratch(spark).store("landing")
    source = shop_source(Dataset(spark, data_dir))
    run_manifest(
        get_settings_path("tills.json"), source, landing, as_of=date(2020, 12, 31)
    )
    return landing.read("pos_items")


def fleet_manifest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each service's latest run using its own manifest, and report on each entry.

    An entry's ``status`` is either ``extracted``, with a ``landed_rows`` count, or a skip reason.
    """
    data = Dataset(spark, data_dir)
    valid_runs = (
        dated_runs(data).select(*CALL_KEYS, "synced_at_utc", "run_date").dropna()
    )
    latest_runs = max_row_per_key(valid_runs, ["service_id"], ["sync_id"])
    landing = Scratch(spark).store("landing")
    return extract_fleet(
        data.read("services"), latest_runs, fleet_source(data), landing
    )


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot all document lines using the source's reported schema, and read them back."""
    landing = Scratch(spark).store("landing")
    snapshot_table(open_source(spark, "parquet", data_dir), "ticket_lines", landing)
    return landing.read("ticket_lines")


def filtered_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract high-value documents and returns, excluding cancelled ones."""
    source = open_source(spark, "parquet", data_dir)
    return extract(_read_single_entry(spark, "notable_documents.json"), source)


def joined_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lines of documents that changed in the lookback window as of 2021-01-04."""
    source = open_source(spark, "parquet", data_dir)
    return extract(
        _read_single_entry(spark, "recent_lines.json"), source, as_of=date(2021, 1, 4)
    )


def ordered_limit_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top 1,000 document lines by net amount, with row numbers."""
    source = open_source(spark, "parquet", data_dir)
    top_lines = extract(
        _read_single_entry(spark, "largest_lines.json"), source, position="row_no"
    )
    return top_lines.selectExpr(
        "line_id", "int(row_no)", "ticket_id", "article_id", "net_amount"
    )


def date_range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the documents created in Q4 2020, partitioned by day."""
    landing = Scratch(spark).store("landing")
    entry = _read_single_entry(spark, "document_backfill.json")
    source = open_source(spark, "parquet", data_dir)
    backfill(entry, source, landing, date(2020, 10, 1), date(2020, 12, 31))
    return landing.read(entry.table).select(
        "ticket_id",
        "extract_day",
        "service_id",
        "sale_date",
        "net_amount",
        "created_at",
    )


def manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entries of every service's manifest, quarantining unreadable manifests."""
    services = Dataset(spark, data_dir).read("services")
    unreadable = manifests.find_unreadable_manifests(services)
    Scratch(spark).store("warehouse").replace(quarantine_of("manifests"), unreadable)
    return manifests.parse_manifest_entries(services).select(
        *("service_id", "entry_no", "table_name", "active", "field_names"),
        *("row_filter", "row_limit", "comment1", "comment2"),
    )


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manifest settings, across all services, that would lose or duplicate warehouse rows."""
    return manifests.find_manifest_problems(Dataset(spark, data_dir).read("services"))


def shop_source(data: Dataset) -> DataFrameSource:
    """Build a source from the code map and the stored shop tables, without ``sync_id``."""
    names = ("pos_items", "articles", "article_keys")
    tables = {name: data.stored(name).drop("sync_id") for name in names}
    return DataFrameSource({**tables, "code_map": data.read("code_map")})


def fleet_source(data: Dataset) -> DataFrameSource:
    """Build a source of all service-owned tables, keyed by the names used in the manifests."""
    tables = {
        name: df for name, df in shop_source(data).tables.items() if name != "code_map"
    }
    for name in ("ledger_balances", "stock_balances"):
        balances = data.stored("period_balances").filter(F.col("table_name") == name)
        tables[name] = balances.drop("sync_id", "table_name")
    tables["ticket_headers"] = data.read("ticket_headers")
    ticket_services = data.read("ticket_headers").select("ticket_id", "service_id")
    tables["ticket_lines"] = data.read("ticket_lines").join(
        ticket_services, "ticket_id", "left"
    )
    return DataFrameSource(tables)


def _read_single_entry(spark: SparkSession, manifest_name: str) -> ManifestEntry:
    (entry,) = read_manifest(spark, get_settings_path(manifest_name))
    return entry
