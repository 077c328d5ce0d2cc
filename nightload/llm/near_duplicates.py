"""Group near-duplicate texts using circulant MinHash, LSH banding and exact Jaccard similarity.

Every pair that shares a bucket is a candidate, but a component only needs enough edges to connect
it, so the pairs in a bucket are never fully enumerated:

1. Identical shingle sets are deduplicated into one node.
2. Each node in a bucket is compared with the bucket's most central node. This connects a group of
   near-duplicates of any size with one comparison per member.
3. If a bucket still spans several components, an exact prefix filter finds every edge between them.
   It skips texts that only share a frequently quoted passage.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.llm.arrays import split_batches_by_size
from nightload.llm.corpus import (
    documents,
    deduplicate_by_id,
    select_texts,
    exclude_documents,
)
from nightload.llm.shingles import CirculantMinHasher, MinHashConfig, shingle_sets
from nightload.llm.steps import CheckpointManager
from nightload.operators.links import connected_components

HASH_LIST_TYPE = pa.list_(pa.int64())


def near_duplicates(
    rows: DataFrame,
    settings: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents with similar word shingle sets into connected components.

    Every match is verified on the full shingle sets, and the threshold is inclusive. A text that is
    null or has no words has an empty set and matches nothing. Rows with a null id are dropped, and
    for duplicate ids the text that sorts last is used. Other columns are ignored regardless of
    their names, and empty input produces empty output.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
        component) and ``kept`` (true for the document with that id).
    """
    return _find_duplicate_groups(documents(rows, id_column, text_column), settings)


def drop_near_duplicates(
    rows: DataFrame,
    settings: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row that ``near_duplicates`` keeps for each group, with all its columns."""
    keyed_df = deduplicate_by_id(rows, id_column, text_column)
    return exclude_documents(
        keyed_df,
        _find_duplicate_groups(select_texts(keyed_df, text_column), settings).filter(
            "NOT kept"
        ),
    )


def _find_duplicate_groups(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    with CheckpointManager(texts.sparkSession) as checkpoints:
        schema = "doc_id BIGINT, size BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
        signatures = checkpoints.save(
            texts.mapInArrow(partial(_compute_signatures, settings=settings), schema)
        )
        nodes = checkpoints.save(
            signatures.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))
        )
        bucket_members = _shared_bucket_members(nodes, checkpoints)
        candidates = texts.join(
            bucket_members.selectExpr("node AS doc_id").distinct(), "doc_id"
        )
        candidate_sets = candidates.mapInArrow(
            partial(_list_shingles, settings=settings),
            "node BIGINT, shingles ARRAY<BIGINT>",
        )
        verifier = _PairVerifier(
            checkpoints.save(candidate_sets), settings.threshold, checkpoints
        )
        components = connected_components(
            verifier.confirm(_pair_with_bucket_centres(bucket_members, checkpoints))
        )
        unresolved_nodes = _mixed_bucket_members(
            bucket_members, components, checkpoints
        )
        cross_edges = checkpoints.save(
            verifier.confirm(verifier.pairs_across(unresolved_nodes))
        )
        if not cross_edges.isEmpty():
            components = connected_components(components.union(cross_edges))
        grouped = (
            signatures.join(nodes.select("digest", "node"), "digest", "left")
            .join(components.toDF("node", "root"), "node", "left")
            .selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(root, node, doc_id) AS component_id",
            )
            .withColumn("kept", F.expr("doc_id = component_id"))
        )
        return CheckpointManager(texts.sparkSession).save(grouped)


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], settings: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    hasher = CirculantMinHasher(settings)
    for batch in split_batches_by_size(batches):
        sets = list(shingle_sets(batch["text"], settings.words))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": [len(shingles) for shingles in sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "buckets": pa.array(list(hasher.buckets(sets)), HASH_LIST_TYPE),
            }
        )


def _list_shingles(
    batches: Iterable[pa.RecordBatch], settings: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        sets = [
            shingles.view(np.int64)
            for shingles in shingle_sets(batch["text"], settings.words)
        ]
        yield pa.record_batch(
            {"node": batch["doc_id"], "shingles": pa.array(sets, HASH_LIST_TYPE)}
        )


def _shared_bucket_members(
    nodes: DataFrame, checkpoints: CheckpointManager
) -> DataFrame:
    """Return ``bucket``, ``node`` and bucket size (``crowd``) for buckets with multiple nodes."""
    bucket_members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        bucket_members.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    return checkpoints.save(
        bucket_members.join(checkpoints.save(bucket_sizes), "bucket")
    )


def _pair_with_bucket_centres(
    bucket_members: DataFrame, checkpoints: CheckpointManager
) -> DataFrame:
    """Pair each node with its bucket's centre, the member with the largest sum of bucket sizes."""
    centrality = F.sum("crowd").over(Window.partitionBy("node"))
    centres = (
        bucket_members.withColumn("company", centrality)
        .groupBy("bucket")
        .agg(F.expr("min(struct(-company, node)).node AS other"))
    )
    return bucket_members.join(checkpoints.save(centres), "bucket").filter(
        "node <> other"
    )


def _mixed_bucket_members(
    bucket_members: DataFrame, components: DataFrame, checkpoints: CheckpointManager
) -> DataFrame:
    """Return each ``node`` that shares a bucket with another component, and its own ``root``."""
    labelled_members = checkpoints.save(
        bucket_members.filter("crowd > 2")
        .join(components.toDF("node", "root"), "node", "left")
        .selectExpr("bucket", "node", "coalesce(root, node) AS root")
    )
    mixed_buckets = (
        labelled_members.groupBy("bucket")
        .agg(F.expr("min(root) < max(root) AS mixed"))
        .filter("mixed")
    )
    return (
        labelled_members.join(checkpoints.save(mixed_buckets), "bucket")
        .select("node", "root")
        .distinct()
    )


class _PairVerifier:
    """Verify candidate pairs by exact Jaccard similarity, using integer arithmetic."""

    def __init__(
        self, sets: DataFrame, threshold: float, checkpoints: CheckpointManager
    ):
        self.sets = sets
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.steps = checkpoints

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Return the (``node``, ``other``) pairs that meet the threshold as (``high``, ``low``)."""
        overlap = "size(array_intersect(high_set, low_set))"
        return (
            pairs.selectExpr(
                "greatest(node, other) AS high", "least(node, other) AS low"
            )
            .distinct()
            .join(self.sets.toDF("high", "high_set"), "high")
            .join(self.sets.toDF("low", "low_set"), "low")
            .filter(self._suffices(overlap, "size(high_set)", "size(low_set)"))
            .select("high", "low")
        )

    def pairs_across(self, nodes: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs, including every pair that meets the threshold.

        With shingles sorted by ascending frequency, the overlap of two sets is bounded by either
        set's suffix length (``rest``) from their first shared shingle (Xiao et al., 2008). A match
        must therefore share a rare shingle. Components are paired before nodes, so that no
        component is joined to itself.
        """
        checkpoints = self.steps
        threshold = self.threshold
        node_shingles = checkpoints.save(self.sets.join(nodes, "node")).selectExpr(
            "node",
            "root",
            "bigint(size(shingles)) AS size",
            "explode(shingles) AS shingle",
        )
        shingle_counts = checkpoints.save(
            node_shingles.groupBy("shingle").count().filter("count > 1")
        )
        suffix_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
        prefixes = checkpoints.save(
            node_shingles.join(shingle_counts, "shingle")
            .withColumn("rest", F.row_number().over(suffix_window))
            .filter(f"rest * {threshold.denominator}L >= size * {threshold.numerator}L")
            .select("shingle", "root", "node", "size", "rest")
        )
        index_prefixes = prefixes.filter(self._suffices("rest", "size", "size")).toDF(
            "shingle", "other_root", "other", "other_size", "other_rest"
        )
        component_min_sizes = index_prefixes.groupBy("shingle", "other_root").agg(
            F.min("other_size").alias("least")
        )
        return (
            prefixes.join(checkpoints.save(component_min_sizes), "shingle")
            .filter("root <> other_root AND least <= size")
            .filter(self._suffices("rest", "size", "least"))
            .join(index_prefixes, ["shingle", "other_root"])
            .filter("other_size <= size")
            .filter(self._suffices("least(rest, other_rest)", "size", "other_size"))
        )

    def _suffices(self, overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate that checks the Jaccard threshold from an overlap and set sizes."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return f"{overlap} * {numerator + denominator}L >= (bigint({size}) + {other_size}) * {numerator}L"
