"""Group near-duplicate embeddings by cosine similarity.

Duplicates would saturate each other's neighbour lists, so they are collapsed first: identical
vectors into one point, and dense clusters of linked points into balls. NN-descent then finds pairs
of nearby balls. Each ball is split into concentric rings. By the triangle inequality, most ring
pairs are either fully linked or not linked at all, and only the rest are compared in double
precision, block by block. This yields a link count per member, so the edges of a dense cluster are
never materialized.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.llm.corpus import deduplicate_by_id
from nightload.llm.crowds import collapse_dense_clusters
from nightload.llm.descent import NNDescentConfig, find_close_pairs
from nightload.llm.directions import TOLERANCE, pack_directions
from nightload.llm.steps import CheckpointManager
from nightload.operators.links import connected_components

BLOCK_POINTS = 1024
# Number of rings spanning the largest angle at which a link is guaranteed.
RINGS = 16
VECTOR_SCHEMA = (
    "vec_id BIGINT, digest BINARY, vector ARRAY<DOUBLE>, norm DOUBLE, direction BINARY"
)
MEMBER_LINK_SCHEMA = "point BIGINT, weight BIGINT, ball BIGINT, host_ball BIGINT"


def embedding_duplicates(
    rows: DataFrame,
    threshold: float = 0.9,
    search: NNDescentConfig = NNDescentConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors with cosine similarity >= ``threshold`` and label the connected components.

    Every link meets the threshold. The search is approximate and can miss links, so it reports
    its estimated recall.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Rows with a null id are dropped, and duplicate
    ids resolve to the greatest vector. Other columns are ignored, and empty input returns no rows.

    Returns:
        One row per vector: ``vec_id``, ``n_links`` (number of directly linked vectors),
        ``component_id`` (smallest id in the component), ``kept`` (whether this is that id),
        ``audited_recall`` (recall on a sample's true pairs) and ``planted_recall`` (recall on
        synthetic pairs at the threshold). A recall is null if there were no pairs to measure.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a cosine above 0")
    spark = rows.sparkSession
    angle = math.acos(threshold)
    vector = F.col("row")[vector_column].cast("array<double>")
    deduplicated = deduplicate_by_id(rows, id_column, vector_column)
    vectors = deduplicated.select("id", vector).toDF("vec_id", "vector")
    with CheckpointManager(spark) as checkpoints:
        valid_vectors = checkpoints.save(
            vectors.mapInArrow(_prepare_vectors, VECTOR_SCHEMA)
        )
        points = _deduplicate_vectors(valid_vectors, checkpoints)
        members, centres = collapse_dense_clusters(points, angle, search, checkpoints)
        ring_level = F.floor(
            F.col("offset") * RINGS / max(angle - TOLERANCE, TOLERANCE)
        )
        members = members.join(points.select("point", "digest", "weight"), "point")
        members = checkpoints.save(members.withColumn("level", ring_level))
        rings = checkpoints.save(_build_rings(members))
        balls = centres.join(
            rings.groupBy("ball").agg(F.max("radius").alias("radius")), "ball"
        )
        nodes = checkpoints.save(
            balls.selectExpr("ball AS node", "radius", "centre AS direction")
        )
        pairs, recall = find_close_pairs(nodes, angle, search, checkpoints)
        clusters = _cluster_points(
            points, members, rings, pairs, threshold, checkpoints
        )
        result = (
            vectors.select("vec_id")
            .join(
                valid_vectors.select("digest", "vec_id").join(clusters, "digest"),
                "vec_id",
                "left",
            )
            .selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(root, vec_id) AS component_id",
                "coalesce(root = vec_id, true) AS kept",
            )
        )
        metrics = {"audited_recall": recall.audited, "planted_recall": recall.planted}
        metrics = {name: F.lit(value).cast("double") for name, value in metrics.items()}
        return CheckpointManager(spark).save(result.withColumns(metrics))


def _prepare_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the valid vectors, each scaled by a power of two so that squaring can't overflow."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
        for dim in np.unique(dims[dims > 0]).tolist():
            dim_batch = batch.filter(dims == dim)
            values = (
                dim_batch["vector"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, dim)
            )
            is_valid = np.isfinite(values).all(axis=1) & values.any(axis=1)
            _, exponents = np.frexp(np.abs(values[is_valid]).max(axis=1))
            scaled = np.ldexp(values[is_valid], -exponents[:, None])
            norms = np.linalg.norm(scaled, axis=1)
            offsets = np.arange(len(scaled) + 1) * dim
            yield pa.record_batch(
                {
                    "vec_id": dim_batch["vec_id"].filter(is_valid),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, scaled), pa.binary()
                    ),
                    "vector": pa.ListArray.from_arrays(offsets, scaled.ravel()),
                    "norm": norms,
                    "direction": pack_directions(scaled / norms[:, None]),
                }
            )


def _deduplicate_vectors(
    valid_vectors: DataFrame, checkpoints: CheckpointManager
) -> DataFrame:
    """Return each distinct vector with its smallest id (``point``) and its count (``weight``)."""
    aggregates = F.min("vec_id").alias("point"), F.count("*").alias("weight")
    point_counts = valid_vectors.groupBy("digest").agg(*aggregates).drop("digest")
    return checkpoints.save(
        valid_vectors.withColumnRenamed("vec_id", "point").join(point_counts, "point")
    )


def _build_rings(members: DataFrame) -> DataFrame:
    """Aggregate one ``ring`` per ``ball`` and ``level``, identified by its smallest point id."""
    return members.groupBy("ball", "level").agg(
        F.min("point").alias("ring"),
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.max("offset").alias("radius"),
    )


def _candidate_ring_pairs(
    rings: DataFrame, pairs: DataFrame, angle: float
) -> DataFrame:
    """Return candidate ring pairs ``a`` and ``b``, flagged ``certain`` if all members must link.

    The rings belong to two nearby balls or to the same ball. Each ring is also paired with itself.
    """
    ring = F.struct("ring", "size", "weight", "radius")
    self_pairs = rings.filter("ring = ball").selectExpr(
        "ball AS high", "ball AS low", "0D AS apart"
    )
    is_singleton = "a.ring = b.ring AND a.size = 1"
    is_certain = F.expr(
        f"apart + a.radius + b.radius <= {angle - TOLERANCE} OR {is_singleton}"
    )
    return (
        pairs.selectExpr(
            "high", "low", "acos(greatest(least(cosine, 1F), -1F)) AS apart"
        )
        .union(self_pairs)
        .join(rings.select("ball", ring).toDF("high", "a"), "high")
        .join(rings.select("ball", ring).toDF("low", "b"), "low")
        .filter("high <> low OR a.ring >= b.ring")
        .filter(f"apart - a.radius - b.radius <= {angle + TOLERANCE}")
        .select("high", "low", "a", "b", is_certain.alias("certain"))
    )


def _cluster_points(
    points: DataFrame,
    members: DataFrame,
    rings: DataFrame,
    pairs: DataFrame,
    threshold: float,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Compute ``n_links`` and the component ``root`` per ``digest`` from pairs of nearby balls."""
    pairs = checkpoints.save(_candidate_ring_pairs(rings, pairs, math.acos(threshold)))
    members = members.join(
        rings.select("ball", "level", "ring", "size"), ["ball", "level"]
    )
    certain_pairs = pairs.filter("certain")
    uncertain_pairs = pairs.filter("NOT certain").selectExpr(
        "a.ring AS ring", "b.ring AS other_ring"
    )
    blocks = checkpoints.save(_build_blocks(points, members, uncertain_pairs))
    member_links = checkpoints.save(
        _count_member_links(uncertain_pairs, blocks, threshold, checkpoints)
    )
    links_by_point = member_links.groupBy("point").agg(
        F.sum("weight").alias("by_point")
    )
    endpoints = certain_pairs.selectExpr(
        "stack(2, a.ring, b.weight, b.ring, if(a.ring = b.ring, 0L, a.weight)) AS (ring, weight)"
    )
    links_by_ring = checkpoints.save(
        endpoints.groupBy("ring").agg(F.sum("weight").alias("by_ring"))
    )
    verified_edges = member_links.selectExpr(
        "greatest(ball, host_ball)", "least(ball, host_ball)"
    )
    edges = (
        certain_pairs.select("high", "low").union(verified_edges).filter("high <> low")
    )
    # The counts include the point's own duplicates, so subtract one for the vector itself.
    return (
        members.join(links_by_ring, "ring", "left")
        .join(links_by_point, "point", "left")
        .join(connected_components(edges).toDF("ball", "root"), "ball", "left")
        .selectExpr(
            "digest",
            "coalesce(by_ring, 0) + coalesce(by_point, 0) - 1 AS n_links",
            "coalesce(root, ball) AS root",
        )
    )


def _build_blocks(points: DataFrame, members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Hash the members of each ring in ``pairs`` into blocks of up to about ``BLOCK_POINTS``."""
    paired_rings = pairs.selectExpr(
        "explode(array(ring, other_ring)) AS ring"
    ).distinct()
    bucket = F.expr(f"pmod(xxhash64(point), ceil(size / {BLOCK_POINTS})) AS share")
    member_list = F.collect_list(F.struct("point", "ball", "weight", "norm", "vector"))
    return (
        members.join(paired_rings, "ring", "left_semi")
        .join(points.select("point", "norm", "vector"), "point")
        .groupBy("ring", bucket)
        .agg(
            F.min("point").alias("block"),
            F.count("*").alias("size"),
            member_list.alias("members"),
        )
    )


def _count_member_links(
    pairs: DataFrame,
    blocks: DataFrame,
    threshold: float,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Sum the ``weight`` that each ``point`` links to in the rings paired with its own.

    In each block pair, the smaller block (``visitor``) is sent to the larger (``host``). Visitors
    are batched into groups of about one block (``party``), so a dense cluster's vectors aren't
    shuffled again for every nearby outlier.
    """
    block_keys = blocks.select("ring", F.struct("size", "block"))
    block_pairs = checkpoints.save(
        pairs.join(block_keys.toDF("ring", "a"), "ring")
        .join(block_keys.toDF("other_ring", "b"), "other_ring")
        .filter("ring <> other_ring OR a.block >= b.block")
        .selectExpr("greatest(a, b).block AS host", "least(a, b) AS visitor")
        .select("host", "visitor.*")
    )
    batch_counts = block_pairs.groupBy("host").agg(
        F.ceil(F.sum("size") / BLOCK_POINTS).alias("parties")
    )
    # Set the partition count explicitly: a block is far larger than the row that references it.
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        block_pairs.join(checkpoints.save(batch_counts), "host")
        .repartition(num_partitions, "block")
        .join(blocks.select("block", "members"), "block")
        .withColumn("party", F.expr("pmod(xxhash64(block, host), parties)"))
        .repartition("host", "party")
        .groupBy("host", "party")
        .agg(F.flatten(F.collect_list("members")).alias("visitors"))
        .join(blocks.selectExpr("block AS host", "members"), "host")
        .mapInArrow(partial(_compare_blocks, threshold=threshold), MEMBER_LINK_SCHEMA)
        .groupBy("point", "ball", "host_ball")
        .agg(F.sum("weight").alias("weight"))
    )


def _compare_blocks(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        counts = []
        for members, other_members in zip(batch["members"], batch["visitors"]):
            ids, balls, weights, norms, vectors = _unpack(members)
            other_ids, other_balls, other_weights, other_norms, other_vectors = _unpack(
                other_members
            )
            is_same_point = ids[:, None] == other_ids
            links = is_same_point | (
                vectors @ other_vectors.T / np.outer(norms, other_norms) >= threshold
            )
            # When a block is compared with itself, count its links only on the host side.
            other_counts = np.where(is_same_point.any(axis=0), 0, weights @ links)
            counts.append((ids, links @ other_weights, balls, balls))
            counts.append(
                (
                    other_ids,
                    other_counts,
                    other_balls,
                    np.full_like(other_balls, balls[0]),
                )
            )
        columns = [np.concatenate(parts) for parts in zip(*counts)]
        result = pa.record_batch(
            columns, names=["point", "weight", "ball", "host_ball"]
        )
        yield result.filter(pc.greater(result["weight"], 0))


def _unpack(block: pa.ListScalar) -> tuple[np.ndarray, ...]:
    """Return the ids, balls, weights, norms and vectors of a block's members."""
    *columns, vectors = block.values.flatten()
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return *(column.to_numpy() for column in columns), matrix
