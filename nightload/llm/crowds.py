"""Collapse dense clusters of linked points into balls, so searches skip the pairs within them.

Points are bucketed by random-hyperplane hashing. In each bucket, the best-connected point absorbs
its neighbours if they form a large enough cluster, and represents them as their leader in the next
round. A cluster of any size therefore shrinks by a factor of about the bucket size per round. Every
merge follows a true link, so a ball lies within one connected component, though its members need
not all be linked to each other.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.llm.descent import NNDescentConfig, salt_large_buckets
from nightload.llm.directions import (
    TOLERANCE,
    group_by_dimension,
    pack_directions,
    hyperplane_hash,
    unpack_directions,
)
from nightload.llm.steps import CheckpointManager

# A cluster leader with the count, minimum id and mean direction of the points it represents.
LEADER_SCHEMA = (
    "node BIGINT, size BIGINT, lowest BIGINT, direction BINARY, centre BINARY"
)
CELL_SEED = 1 << 32


def collapse_dense_clusters(
    points_df: DataFrame,
    angle: float,
    settings: NNDescentConfig,
    checkpoints: CheckpointManager,
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``point`` to a ball by its ``direction``. Unclustered points get their own ball.

    Returns:
        Two DataFrames: each ``point`` with its ``ball`` and angular ``offset`` from the ball's
        centre, and each ``ball`` with its ``centre``. A ball's id is its minimum point id.
    """
    leaders_df = points_df.selectExpr(
        "point AS node",
        "1L AS size",
        "point AS lowest",
        "direction",
        "direction AS centre",
    )
    assignments_df = points_df.selectExpr("point", "point AS node")
    depth = settings.planes(points_df.count())
    # Only follow links that hold even after allowing for single-precision rounding error.
    min_cosine = math.cos(angle - TOLERANCE) if angle > TOLERANCE else math.inf

    def collapse_bucket(bucket: pa.Table) -> pa.Table:
        (candidates,) = bucket.sort_by("node").combine_chunks().to_batches()
        return _assign_leaders(candidates, min_cosine, settings.min_crowd)

    for round_no in range(settings.folds):
        assign_buckets = partial(_assign_buckets, depth=depth, round_no=round_no)
        candidates_df = leaders_df.mapInArrow(
            assign_buckets, f"{LEADER_SCHEMA}, meeting BIGINT"
        )
        collapsed_df = checkpoints.save(
            salt_large_buckets(candidates_df, settings, round_no, checkpoints)
            .groupBy("meeting", "room", F.length("direction"))
            .applyInArrow(collapse_bucket, f"{LEADER_SCHEMA}, leader BIGINT")
        )
        leaders_df = collapsed_df.filter("leader = node").drop("leader")
        merged_df = collapsed_df.filter("leader <> node").select("node", "leader")
        assignments_df = assignments_df.join(merged_df, "node", "left").selectExpr(
            "point", "nvl(leader, node) AS node"
        )
        if merged_df.count() < settings.min_crowd:
            break
    balls_df = leaders_df.selectExpr("node", "lowest AS ball", "centre")
    members_df = assignments_df.join(balls_df, "node").join(
        points_df.select("point", "direction"), "point"
    )
    offsets_df = members_df.mapInArrow(
        _compute_angular_offsets, "point BIGINT, ball BIGINT, offset DOUBLE"
    )
    return offsets_df, balls_df.drop("node")


def _assign_buckets(
    batches: Iterable[pa.RecordBatch], depth: int, round_no: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _ in group_by_dimension(batch):
            bucket_ids = hyperplane_hash(
                unpack_directions(rows["centre"]), depth, CELL_SEED, round_no
            )
            yield rows.append_column("meeting", pa.array(bucket_ids))


def _assign_leaders(
    candidates: pa.RecordBatch, min_cosine: float, min_cluster_size: int
) -> pa.Table:
    """Assign a ``leader`` to each node in a bucket and update the leaders' cluster statistics."""
    ids, sizes, min_ids = (
        candidates[name].to_numpy().copy() for name in ("node", "size", "lowest")
    )
    directions = unpack_directions(candidates["direction"])
    centres = unpack_directions(candidates["centre"]).copy()
    adjacency = directions @ directions.T >= min_cosine
    np.fill_diagonal(adjacency, True)
    weighted_degrees = adjacency @ sizes.astype(np.float32)
    leader_ids = ids.copy()
    unassigned = np.ones(len(ids), bool)
    for leader in np.argsort(-weighted_degrees, kind="stable")[
        : np.count_nonzero(weighted_degrees >= min_cluster_size)
    ]:
        if (
            unassigned[leader]
            and (size := sizes[members := adjacency[leader] & unassigned].sum())
            >= min_cluster_size
        ):
            weighted_sum = sizes[members] @ centres[members]
            if norm := np.linalg.norm(weighted_sum):
                centres[leader] = weighted_sum / norm
            sizes[leader], min_ids[leader] = size, min_ids[members].min()
            leader_ids[members], unassigned[members] = ids[leader], False
    columns = {
        "node": ids,
        "size": sizes,
        "lowest": min_ids,
        "direction": candidates["direction"],
    }
    return pa.table(
        columns | {"centre": pack_directions(centres), "leader": leader_ids}
    )


def _compute_angular_offsets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, directions in group_by_dimension(batch):
            # Chord length stays numerically accurate for small angles, unlike the cosine.
            chords = np.linalg.norm(
                directions.astype(float) - unpack_directions(rows["centre"]), axis=1
            )
            offsets = 2 * np.arcsin((chords / 2).clip(max=1))
            yield rows.select(["point", "ball"]).append_column(
                "offset", pa.array(offsets)
            )
