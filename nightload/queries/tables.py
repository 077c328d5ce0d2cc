"""Queries for warehouse setup, schema enforcement, surrogate keys and table layout."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.functions.totals import total
from nightload.operators.conform import ColumnRule, MissingRule, conform, fill_missing
from nightload.operators.merges import union_by_name
from nightload.plans.consolidate import consolidate
from nightload.plans.setup import install
from nightload.plans.tables import append_with_ids, quarantine_of
from nightload.reports.profiles import with_order_flag
from nightload.session import run_concurrently
from nightload.sources.dataset import Dataset
from nightload.sources.layouts import Layout
from nightload.sources.scratch import Scratch

TIME_OF_DAY_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
RATE_PATTERN = r"[0-9]{1,12}(\.[0-9]{1,6})?"
TICKET_RULES = [
    ColumnRule("ticket_id", "bigint"),
    ColumnRule("folio", required=True, max_length=9),
    ColumnRule("sale_date", "date", required=True),
    ColumnRule("sale_time", pattern=TIME_OF_DAY_PATTERN),
    ColumnRule("exchange_rate", "decimal(18,6)", pattern=RATE_PATTERN, default="1"),
    ColumnRule("invoice_start", "date"),
    ColumnRule("applied", "tinyint", default="0"),
]
TICKET_FALLBACKS = [
    MissingRule("folio", "blank"),
    MissingRule("payment_method", "blank", fallback="'unknown'"),
    MissingRule("customer_id", "zero"),
    MissingRule("invoice_start", "bad_date", fallback="sale_date"),
    MissingRule("tax_amount", fallback="0"),
    MissingRule("changed_at", fallback="created_at"),
]


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install the control tables twice and return the validation result of each settings row.

    For rejected rows, ``bad_column`` is the first column that exceeds its length limit.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Scratch(spark).store("warehouse")
    key_columns = {
        "services": "service_id",
        "stores": "service_id",
        "code_map": "map_id",
    }
    settings = {name: dataset.read(name) for name in key_columns}
    install(warehouse, settings)
    install(warehouse, settings)

    def read_validation_results(name: str) -> DataFrame:
        rows = union_by_name(
            [warehouse.read(name), warehouse.read(quarantine_of(name))]
        )
        return rows.selectExpr(
            f"'{name}' AS table_name",
            f"string({key_columns[name]}) AS row_key",
            "bad_column IS NULL AS accepted",
            "bad_column",
        )

    return union_by_name(map(read_validation_results, key_columns))


def conform_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw tickets into a typed table, reporting each rejected row's first invalid column."""
    conformed = conform(
        Dataset(spark, data_dir).read("ticket_headers"), TICKET_RULES, trim=True
    )
    warehouse = Scratch(spark).store("warehouse")
    tables = {
        "tickets": conformed.accepted,
        quarantine_of("tickets"): conformed.rejected,
    }
    run_concurrently(
        spark, [partial(warehouse.append, *item) for item in tables.items()]
    )
    rejected = warehouse.read(quarantine_of("tickets")).select(
        "ticket_id", "bad_column"
    )
    return union_by_name([rejected, warehouse.read("tickets").drop("sale_time")])


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blanks, zeros and invalid dates in ticket headers with their fallback values."""
    tickets = Dataset(spark, data_dir).read("ticket_headers")
    filled = fill_missing(
        tickets.withColumnRenamed("modified_at", "changed_at"), TICKET_FALLBACKS
    )
    return filled.select("ticket_id", *(rule.name for rule in TICKET_FALLBACKS))


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys in two appends: tickets before December 2020, then the rest."""
    order_by = ["service_id", F.asc_nulls_last("sale_date"), "ticket_id"]
    load_no_expr = "if(sale_date < DATE '2020-12-01', 1, 2) AS load_no"
    tickets = Dataset(spark, data_dir).read("ticket_headers")
    tickets = tickets.selectExpr("ticket_id", "service_id", "sale_date", load_no_expr)
    warehouse = Scratch(spark).store("warehouse")
    for load_no in (1, 2):
        batch = tickets.filter(f"load_no = {load_no}")
        append_with_ids(warehouse, "tickets", batch, order_by, "surrogate_id")
    return warehouse.read("tickets").select("ticket_id", "load_no", "surrogate_id")


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tickets partitioned by month and sorted by service and ticket; summarise each month.

    ``unsorted_rows`` counts the rows that are out of order within the written files.
    """
    layout = Layout(
        ("sale_month",), sort_by=("service_id", "ticket_id"), clustered=True
    )
    tickets = Dataset(spark, data_dir).read("ticket_headers")
    tickets_with_month = tickets.withColumn("sale_month", F.trunc("sale_date", "month"))
    warehouse = Scratch(spark).store("warehouse")
    warehouse.replace("tickets", tickets_with_month, layout)
    return (
        with_order_flag(warehouse.read("tickets"), layout.sort_by)
        .groupBy("sale_month")
        .agg(
            F.expr("count(*) AS tickets"),
            F.expr("count(DISTINCT service_id) AS services"),
            F.expr("min(ticket_id) AS min_ticket_id"),
            F.expr("max(ticket_id) AS max_ticket_id"),
            total("net_amount").alias("net_amount"),
            F.expr("count_if(out_of_order) AS unsorted_rows"),
        )
    )


def consolidate_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the stores' existing POS rows into the chain-level table."""
    dataset = Dataset(spark, data_dir)
    items = dataset.stored("pos_items").select(
        "service_id", "sale_date", "check_no", "item_no", "quantity", "amount"
    )
    warehouse = Scratch(spark).store("warehouse")
    consolidate(
        items,
        dataset.read("services"),
        dataset.read("stores"),
        warehouse,
        "chain_items",
    )
    return warehouse.read("chain_items")
