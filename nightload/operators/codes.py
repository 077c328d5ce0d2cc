"""Look up manually entered codes, ignoring case, accents and trailing spaces."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.functions.text import folded
from nightload.operators.merges import union_by_name
from nightload.sources.scratch import Scratch


def with_labels(
    rows: DataFrame, column: str, code_map: DataFrame, kind: str
) -> DataFrame:
    """Add ``mapped``, ``label1``, ``label2`` and ``sort_order`` for each row's code.

    If a code has several mappings, the lowest ``map_id`` is used, so the join never fans out.
    """
    labels = (
        code_map.filter(folded("kind") == kind)
        .groupBy(folded("code").alias("_code"))
        .agg(F.expr("min_by(struct(label1, label2, sort_order), map_id) AS _labels"))
    )
    return rows.join(labels, folded(column) == F.col("_code"), "left").selectExpr(
        "* EXCEPT (_code, _labels)", "_labels IS NOT NULL AS mapped", "_labels.*"
    )


def find_unmapped_codes(
    code_sources: Mapping[str, tuple[DataFrame, str]], code_map: DataFrame
) -> DataFrame:
    """Return the raw codes that have no mapping, with their ``row_count`` and ``services`` count.

    ``code_sources`` maps each kind to its table and column. Rows are aggregated by raw code first,
    so each distinct value is normalized only once.
    """
    service_counts = union_by_name(
        rows.groupBy(F.col(column).alias("code"), "service_id")
        .count()
        .withColumn("kind", F.lit(kind))
        for kind, (rows, column) in code_sources.items()
    )
    code_counts = (
        service_counts.filter("trim(code) <> ''")
        .groupBy("kind", "code")
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS services"))
    )
    mapped = code_map.select(
        folded("kind").alias("_kind"), folded("code").alias("_code")
    )
    condition = (folded("kind") == F.col("_kind")) & (folded("code") == F.col("_code"))
    # An anti join would be pushed below the aggregation, where it would compare every input row.
    return (
        code_counts.join(mapped, condition, "left")
        .filter("_code IS NULL")
        .drop("_kind", "_code")
    )


def resolve_article_codes(lines: DataFrame, article_keys: DataFrame) -> DataFrame:
    """Match each line's manually entered ``article_code`` against its service's article keys.

    Adds the ``matched_articles`` count, the lowest matching id as ``resolved_article_id``, and
    ``agrees``, which is true if the line's own article is a match. Keys are aggregated per code
    first, so a code shared by many articles never fans out the join. The aggregates are
    materialized so that Spark can split the lines of a skewed code across tasks.
    """
    join_keys = ["service_id", "_code"]
    scratch = Scratch(article_keys.sparkSession)
    articles = scratch.save(
        article_keys.filter("article_id IS NOT NULL AND trim(key_code) <> ''")
        .select("service_id", folded("key_code").alias("_code"), "article_id")
        .distinct()
    )
    code_summary = articles.groupBy(*join_keys).agg(
        F.expr("count(*) AS matched_articles"),
        F.expr("min(article_id) AS resolved_article_id"),
    )
    return (
        lines.withColumn(
            "_code", F.when(F.trim("article_code") != "", folded("article_code"))
        )
        .join(scratch.save(code_summary), join_keys, "left")
        .join(
            articles.withColumn("agrees", F.lit(True)),
            [*join_keys, "article_id"],
            "left",
        )
        .fillna({"matched_articles": 0, "agrees": False})
        .drop("_code")
    )
