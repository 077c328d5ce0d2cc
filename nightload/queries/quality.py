"""Data quality checks on keys, references, codes and links in the replicated and source tables."""

from pyspark.sql import DataFrame, SparkSession

from nightload.operators.codes import (
    find_unmapped_codes,
    resolve_article_codes,
    with_labels,
)
from nightload.operators.integrity import (
    find_key_violations,
    find_orphans,
    find_unreconciled_tickets,
)
from nightload.operators.links import find_chain_roots, group_articles_by_barcode
from nightload.operators.merges import union_by_name
from nightload.sources.dataset import Dataset


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key constraint violations in document lines, document numbers and stored articles."""
    data = Dataset(spark, data_dir)

    def check_key(
        table: str, df: DataFrame, key1: str, key2: str, is_primary: bool
    ) -> DataFrame:
        return find_key_violations(df, [key1, key2], is_primary).selectExpr(
            f"'{table}' AS table_name",
            f"string({key1}) AS key1",
            f"string({key2}) AS key2",
            "problem",
            "row_count",
        )

    return union_by_name(
        [
            check_key(
                "ticket_lines", data.read("ticket_lines"), "ticket_id", "line_no", True
            ),
            check_key(
                "ticket_headers",
                data.read("ticket_headers"),
                "service_id",
                "folio",
                False,
            ),
            check_key(
                "articles", data.stored("articles"), "service_id", "article_id", True
            ),
        ]
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article keys, document lines and ``run_tables`` entries whose parent row is missing."""
    data = Dataset(spark, data_dir)
    foreign_keys = [
        ("article_keys", "articles", ["service_id", "article_id"], data.stored),
        ("ticket_lines", "ticket_headers", ["ticket_id"], data.read),
        ("run_tables", "sync_runs", ["sync_id"], data.read),
    ]
    return union_by_name(
        find_orphans(read(child), read(parent), join_keys).selectExpr(
            f"'{child}' AS child_table",
            *join_keys[:-1],
            f"{join_keys[-1]} AS parent_id",
            "orphans",
        )
        for child, parent, join_keys, read in foreign_keys
    )


def ticket_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose header and lines don't reconcile."""
    data = Dataset(spark, data_dir)
    return find_unreconciled_tickets(
        data.read("ticket_headers"), data.read("ticket_lines")
    )


def map_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the code map labels for each document's payment method."""
    data = Dataset(spark, data_dir)
    tickets = data.read("ticket_headers").select("ticket_id", "payment_method")
    return with_labels(tickets, "payment_method", data.read("code_map"), "payment")


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories, product lines, units and payment methods missing from the code map."""
    data = Dataset(spark, data_dir)
    code_columns = {
        "category": (data.read("pos_items"), "category"),
        "line": (data.read("articles"), "product_line"),
        "unit": (data.read("articles"), "sale_unit"),
        "payment": (data.read("ticket_headers"), "payment_method"),
    }
    return find_unmapped_codes(code_columns, data.read("code_map"))


def collated_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the article code entered on each document line against the stored article keys."""
    data = Dataset(spark, data_dir)
    ticket_services = data.read("ticket_headers").select("ticket_id", "service_id")
    lines = data.read("ticket_lines").join(ticket_services, "ticket_id", "left")
    return resolve_article_codes(lines, data.stored("article_keys")).select(
        "line_id", "article_code", "matched_articles", "resolved_article_id", "agrees"
    )


def ticket_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each document's ``origin_ticket_id`` chain."""
    tickets = Dataset(spark, data_dir).read("ticket_headers")
    return find_chain_roots(tickets, "ticket_id", "origin_ticket_id").selectExpr(
        "ticket_id",
        "root AS root_ticket_id",
        "int(depth) AS depth",
        "state AS chain_state",
    )


def article_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored article to a product group based on shared barcodes."""
    return group_articles_by_barcode(Dataset(spark, data_dir).stored("article_keys"))
