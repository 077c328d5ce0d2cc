"""Find close pairs of unit vectors using NN-descent (Dong, Charikar and Li, 2011).

Each node keeps a list of its nearest known neighbours. A neighbour's neighbour is likely to be a
better one, so each round groups every node's neighbours into a bucket and compares them pairwise.
The lists are initialised from random-hyperplane hash buckets. A list full of close neighbours may
be missing others, so its capacity is doubled. When a round adds almost no close pairs, the graph's
recall is audited, and if it is too low, the search continues from new hash buckets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.llm.arrays import byte_lengths, concat_bytes, sizes_to_offsets
from nightload.llm.directions import (
    TOLERANCE,
    group_by_dimension,
    hyperplane_hash,
    within_angle,
)
from nightload.llm.recall import RecallAudit, Recall
from nightload.llm.steps import CheckpointManager

EDGE_SCHEMA = "node BIGINT, other BIGINT, cosine FLOAT, close BOOLEAN"


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the NN-descent search.

    Attributes:
        neighbours: Neighbour list size before any doubling.
        cuttings: Number of random-hyperplane hash tables used to initialise the lists.
        meeting_size: Approximate maximum number of nodes per bucket. Larger buckets are split.
        settled: Convergence threshold: the fraction of new close pairs at which recall is audited.
        probes: Maximum number of sampled nodes whose exact neighbours the audit computes.
        planted: Maximum number of sampled nodes given a synthetic neighbour at the threshold.
        min_recall: Minimum recall required for both exact and synthetic pairs.
        max_rounds: The search fails if it hasn't passed the audit after this many rounds.
        min_crowd: Minimum size of a dense cluster, which is searched as a single node.
        folds: Maximum rounds of cluster collapsing. Remaining points are searched individually.
    """

    neighbours: int = 6
    cuttings: int = 10
    meeting_size: int = 1024
    settled: float = 0.0005
    probes: int = 2000
    planted: int = 500
    min_recall: float = 0.98
    max_rounds: int = 60
    min_crowd: int = 16
    folds: int = 6

    def planes(self, node_count: int) -> int:
        """Return the hyperplane count for a mean bucket size of at most half ``meeting_size``."""
        return math.ceil(math.log2(max(2 * node_count / self.meeting_size, 1)))


def find_close_pairs(
    nodes_df: DataFrame,
    angle: float,
    settings: NNDescentConfig,
    checkpoints: CheckpointManager,
) -> tuple[DataFrame, Recall]:
    """Return the pairs of balls within ``angle`` of each other, and the audited recall.

    Args:
        nodes_df: Each ``node`` with its ``radius`` and its unit ``direction`` as 32-bit floats.

    Returns:
        Node pairs ``high`` and ``low`` with the ``cosine`` of their directions. The recall measures
        the search alone; pairs found only by the audit are added afterwards.
    """
    audit = RecallAudit(nodes_df, angle, settings.probes, settings.planted, checkpoints)
    nodes_df = audit.nodes
    depth = settings.planes(audit.size)
    edges_df = nodes_df.limit(0).selectExpr(
        "node", "node AS other", "0F AS cosine", "false AS close", "false AS fresh"
    )
    use_hash_buckets, recall = True, None
    for round_no in range(settings.max_rounds):
        if use_hash_buckets:
            assign_buckets = partial(
                _assign_buckets,
                depth=depth,
                cuttings=settings.cuttings,
                round_no=round_no,
            )
            candidates_df = nodes_df.mapInArrow(
                assign_buckets, "meeting BIGINT, node BIGINT"
            )
            candidates_df = candidates_df.withColumn("fresh", F.lit(True))
        else:
            candidates_df = _sample_neighbourhoods(
                edges_df, settings.neighbours, round_no
            )
        proposed_df = _local_join(
            checkpoints.save(candidates_df),
            nodes_df,
            edges_df,
            angle,
            settings,
            round_no,
            checkpoints,
        )
        edges_df = checkpoints.save(
            _update_neighbour_lists(edges_df, proposed_df, settings.neighbours)
        )
        close_edges_df = edges_df.filter("close")
        total_count, new_count = close_edges_df.select(
            F.count("*"), F.count_if("fresh")
        ).first()
        if use_hash_buckets or new_count > settings.settled * total_count:
            use_hash_buckets = False
            continue
        if (recall := audit.recall(close_edges_df)).reaches(settings.min_recall):
            return audit.completed(close_edges_df), recall
        use_hash_buckets = True
    raise RuntimeError(
        f"no settled graph after {settings.max_rounds} rounds; last audit: {recall}"
    )


def salt_large_buckets(
    candidates_df: DataFrame,
    settings: NNDescentConfig,
    round_no: int,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Add a salt (``room``) to each ``node`` in an oversized bucket (``meeting``) to limit skew."""
    salt_count = F.ceil(F.count("*") / settings.meeting_size).alias("rooms")
    large_buckets_df = checkpoints.save(
        candidates_df.groupBy("meeting").agg(salt_count).filter("rooms > 1")
    )
    salt = F.pmod(F.xxhash64("node", "meeting", F.lit(round_no)), F.col("rooms"))
    return (
        candidates_df.join(large_buckets_df, "meeting", "left")
        .withColumn("room", salt)
        .drop("rooms")
    )


def _assign_buckets(
    batches: Iterable[pa.RecordBatch], depth: int, cuttings: int, round_no: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, directions in group_by_dimension(batch):
            for table_index in range(cuttings):
                bucket_ids = hyperplane_hash(directions, depth, round_no, table_index)
                yield pa.record_batch(
                    {
                        "meeting": bucket_ids * cuttings + table_index,
                        "node": rows["node"],
                    }
                )


def _sample_neighbourhoods(
    edges_df: DataFrame, sample_size: int, round_no: int
) -> DataFrame:
    """Build a candidate bucket for each node from its forward and reverse neighbours.

    Long lists are resampled each round. All nodes sample in the same hash order, so the members of
    a large cluster end up in a few shared buckets instead of one bucket per member.
    """
    sample_window = Window.partitionBy("node").orderBy(
        F.xxhash64("other", F.lit(round_no)), "other"
    )
    sampled_df = edges_df.withColumn("lot", F.row_number().over(sample_window)).filter(
        f"lot <= {sample_size}"
    )
    # An existing close pair may not have been sampled yet, so it is still treated as new.
    return sampled_df.selectExpr(
        "stack(2, node, other, other, node) AS (meeting, node)",
        "fresh OR close AS fresh",
    )


def _local_join(
    candidates_df: DataFrame,
    nodes_df: DataFrame,
    edges_df: DataFrame,
    angle: float,
    settings: NNDescentConfig,
    round_no: int,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Compare the candidates in each bucket and return edges that could improve their lists."""
    cosine_threshold = F.expr(
        f"if(count(*) >= {settings.neighbours}, min(cosine), NULL) AS to_beat"
    )
    node_state_df = nodes_df.join(
        edges_df.groupBy("node").agg(cosine_threshold), "node", "left"
    ).fillna({"to_beat": -1.0})
    candidate = F.struct("node", "fresh", "radius", "to_beat", "direction")
    return (
        salt_large_buckets(candidates_df, settings, round_no, checkpoints)
        .join(checkpoints.save(node_state_df), "node")
        .groupBy("meeting", "room", F.length("direction"))
        .agg(F.collect_list(candidate).alias("guests"))
        .filter("size(guests) > 1")
        .select(F.sort_array("guests").alias("guests"))
        .mapInArrow(
            partial(_compare_candidates, angle=angle, neighbours=settings.neighbours),
            EDGE_SCHEMA,
        )
    )


def _compare_candidates(
    batches: Iterable[pa.RecordBatch], angle: float, neighbours: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *columns, packed = batch["guests"].flatten().flatten()
        columns = [column.to_numpy(zero_copy_only=False) for column in columns]
        floats = concat_bytes(packed).view(np.float32)
        vector_offsets = sizes_to_offsets(byte_lengths(packed) // floats.itemsize)
        proposals, buffered_count = [], 0
        for start, end in pairwise(
            sizes_to_offsets(pc.list_value_length(batch["guests"])).tolist()
        ):
            directions = floats[vector_offsets[start] : vector_offsets[end]].reshape(
                end - start, -1
            )
            bucket_columns = (column[start:end] for column in columns)
            proposals.append(
                _propose_edges(*bucket_columns, directions, angle, neighbours)
            )
            buffered_count += len(proposals[-1][0])
            if buffered_count > 1 << 18 or end == len(packed):
                merged = [np.concatenate(parts) for parts in zip(*proposals)]
                yield pa.record_batch(
                    merged, names=["node", "other", "cosine", "close"]
                )
                proposals, buffered_count = [], 0


def _propose_edges(
    ids: np.ndarray,
    is_new: np.ndarray,
    radii: np.ndarray,
    cosine_thresholds: np.ndarray,
    directions: np.ndarray,
    angle: float,
    neighbours: int,
) -> tuple[np.ndarray, ...]:
    """Return a bucket's close pairs, plus each node's top-k edges above its cosine threshold."""
    cosines = directions @ directions.T
    cosines = np.maximum(cosines, cosines.T)
    cosines[(ids[:, None] == ids) | ~(is_new[:, None] | is_new)] = -2
    is_close = within_angle(cosines, radii, radii, angle + TOLERANCE)
    kth = max(len(ids) - neighbours, 0)
    is_top_k = cosines >= np.partition(cosines, kth, axis=1)[:, kth, None]
    rows, columns = np.nonzero(
        is_close | (is_top_k & (cosines > cosine_thresholds[:, None]))
    )
    return ids[rows], ids[columns], cosines[rows, columns], is_close[rows, columns]


def _update_neighbour_lists(
    edges_df: DataFrame, proposed_df: DataFrame, neighbours: int
) -> DataFrame:
    """Keep each node's best edges, doubling its list size until close edges no longer fill it."""
    merged_df = (
        edges_df.withColumn("fresh", F.lit(False))
        .unionByName(proposed_df.withColumn("fresh", F.lit(True)))
        .repartition("node")
        .groupBy("node", "other")
        .agg(
            F.max("cosine").alias("cosine"),
            F.some("close").alias("close"),
            F.every("fresh").alias("fresh"),
        )
    )
    node_window = Window.partitionBy("node")
    min_capacity = F.greatest(
        F.count_if("close").over(node_window) + 1, F.lit(neighbours)
    )
    doublings = F.ceil(F.log2(min_capacity / neighbours))
    rank = F.row_number().over(
        node_window.orderBy(F.desc("close"), F.desc("cosine"), "other")
    )
    flagged_df = merged_df.withColumn(
        "listed", rank <= neighbours * F.pow(2, doublings)
    )
    return flagged_df.filter("listed").drop("listed")
