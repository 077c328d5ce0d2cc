"""Shared helpers for extracting documents from rows and applying operator results to those rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark, allowing it to contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(quote_identifier(name)).cast("string"), F.lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with one space. Single spaces need no replacement."""
    return F.regexp_replace(text, rf"{SPACE}(?:{SPACE}+|(?<!\x20))", " ")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{NOT_SPACE}+")).cast("bigint")


def deduplicate_by_id(
    rows: DataFrame, id_column: str, *order_columns: str
) -> DataFrame:
    """Return one row per non-null ``id``, nested in a ``row`` struct to avoid name collisions.

    Among rows with the same id, the one with the greatest ``order_columns`` values is kept. Ids are
    checked for duplicates first, to avoid shuffling the full rows when they are already unique.
    """
    keyed_df = rows.select(
        F.col(quote_identifier(id_column)).cast("bigint").alias("id"),
        F.struct("*").alias("row"),
    ).filter("id IS NOT NULL")
    if keyed_df.groupBy("id").count().filter("count > 1").isEmpty():
        return keyed_df
    sort_keys = [F.col("row")[name].desc() for name in order_columns] + [
        F.to_json("row")
    ]
    row_number = F.row_number().over(Window.partitionBy("id").orderBy(*sort_keys))
    return keyed_df.withColumn("place", row_number).filter("place = 1").drop("place")


def select_texts(keyed_df: DataFrame, text_column: str) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` from the output of ``deduplicate_by_id``."""
    text = F.coalesce(F.col("row")[text_column].cast("string"), F.lit(""))
    return keyed_df.select(F.col("id").alias("doc_id"), text.alias("text"))


def documents(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by id."""
    return select_texts(deduplicate_by_id(rows, id_column, text_column), text_column)


def exclude_documents(keyed_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Remove excluded doc_ids from ``deduplicate_by_id`` output and restore the input columns."""
    return keyed_df.join(
        excluded_df.selectExpr("doc_id AS id"), "id", "left_anti"
    ).select("row.*")
