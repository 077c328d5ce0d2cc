"""Follow links of any length between documents and between articles.

Both algorithms take a number of passes that grows with the logarithm of the longest path. Each
pass is saved to shared storage, so plans stay short and a lost executor costs one pass at most.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.sources.scratch import Scratch

ENDED = "state IS NOT NULL"
WALKING = "state IS NULL"


def find_chain_roots(rows: DataFrame, key: str, origin: str) -> DataFrame:
    """Follow each row's ``origin`` back to the first row: its ``root``, ``depth`` and ``state``.

    The state is ``complete`` when the root has no origin and ``dangling`` when its origin doesn't
    exist. A row that is on a loop or leads into one has the state ``loop`` and no root.

    Every pass doubles how far each unfinished row has looked. Any row with an end in reach is
    finished by it, so once a pass finishes none, only loops are left.
    """
    scratch = Scratch(rows.sparkSession)
    nodes = rows.selectExpr(f"`{key}` AS id", f"`{origin}` AS origin")
    unlinked = nodes.filter("origin IS NULL").selectExpr(
        "id", "id AS root", "0L AS depth", "'complete' AS state"
    )
    origins = nodes.selectExpr("id AS origin", "origin IS NULL AS is_first")
    first_step = (
        nodes.filter("origin IS NOT NULL")
        .join(origins, "origin", "left")
        .selectExpr(
            "id",
            "if(is_first IS NULL, id, origin) AS root",
            "if(is_first IS NULL, 0L, 1L) AS depth",
            "CASE WHEN is_first IS NULL THEN 'dangling' WHEN is_first THEN 'complete' END AS state",
        )
    )
    reached = scratch.save(first_step)
    finished = reached.filter(ENDED)
    while not (reached.filter(WALKING).isEmpty() or reached.filter(ENDED).isEmpty()):
        walking = reached.filter(WALKING)
        ahead = finished.unionByName(walking).toDF(
            "root", "next_root", "next_depth", "next_state"
        )
        step = walking.join(ahead, "root").selectExpr(
            "id",
            "next_root AS root",
            "depth + next_depth AS depth",
            "next_state AS state",
        )
        reached = scratch.save(step)
        finished = finished.unionByName(reached.filter(ENDED))
    looping = reached.filter(WALKING).selectExpr("id", "'loop' AS state")
    ended = unlinked.unionByName(finished).unionByName(
        looping, allowMissingColumns=True
    )
    return ended.withColumnRenamed("id", key)


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges ``(high, low)`` with ``high > low``, link each node to its component's lowest.

    The result has the same columns, and no row for the lowest nodes themselves. This alternates
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Each step is an aggregate and a join, so no neighbourhood is ever collected.
    The aggregates are saved, so that the joins of a node with very many edges can be split.
    """
    scratch = Scratch(edges.sparkSession)
    edges = scratch.save(edges.distinct())
    while not _is_star_forest(edges):
        lowest = scratch.save(
            edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
        )
        large = edges.join(lowest, "low", "left").selectExpr(
            "high", "coalesce(lowest, low) AS low"
        )
        lowest = scratch.save(large.groupBy("high").agg(F.expr("min(low) AS lowest")))
        small = large.join(lowest, "high").selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        )
        edges = scratch.save(small.distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node that links to a lower one has no other link."""
    ends = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    inner = ends.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS is_inner")
    )
    return inner.filter("is_inner").isEmpty()


def group_articles_by_barcode(keys: DataFrame) -> DataFrame:
    """Group the articles of all services that share a barcode, directly or through others.

    A group is named by its lowest article. The graph is built on barcodes, linked by the articles
    that have several, so a barcode that every shop uses is still a single node.
    """
    article = ["service_id", "article_id"]
    barcode = """CASE WHEN key_role = 'barcode' AND btrim(trim(key_code), '0') <> ''
                      THEN trim(key_code) END AS barcode"""
    coded = keys.filter("article_id IS NOT NULL").selectExpr(*article, barcode)
    articles = coded.groupBy(*article).agg(F.expr("min(barcode) AS first_barcode"))
    links = coded.join(articles, article).filter("barcode > first_barcode")
    roots = connected_components(
        links.selectExpr("barcode AS high", "first_barcode AS low")
    )

    scratch = Scratch(keys.sparkSession)
    placed = scratch.save(
        articles.filter("first_barcode IS NOT NULL")
        .join(roots.toDF("first_barcode", "root"), "first_barcode", "left")
        .selectExpr(*article, "coalesce(root, first_barcode) AS root")
    )
    groups = placed.groupBy("root").agg(
        F.expr("min(struct(service_id, article_id)) AS lowest"),
        F.expr("count(*) AS group_size"),
    )
    grouped = placed.join(scratch.save(groups), "root").selectExpr(
        *article,
        "lowest.service_id AS group_service_id",
        "lowest.article_id AS group_article_id",
        "group_size",
    )
    return grouped.union(
        articles.filter("first_barcode IS NULL").selectExpr(*article * 2, "1L")
    )
