"""Estimate the recall of a similarity search at the cost of one scan.

A bounded sample of probes is compared with all nodes, block by block on the executors. When near
duplicates are rare, the probes yield few or no pairs, so a sample of nodes is also given synthetic
neighbours right at the threshold, where they are hardest to find. The search cannot distinguish
these planted nodes from real ones, and they are removed from its result.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.llm.directions import group_by_dimension, pack_directions, within_angle
from nightload.llm.steps import CheckpointManager

BLOCK_NODES = 2048
NODES_PER_PROBE = 20
BLOCK_SCHEMA = (
    "dimension BIGINT, block STRUCT<ids: BINARY, radii: BINARY, directions: BINARY>"
)
SYNTHETIC_NEIGHBOUR_SCHEMA = (
    "origin BIGINT, node BIGINT, radius DOUBLE, direction BINARY"
)


class Recall(NamedTuple):
    """Recall on the probe pairs and on the planted pairs; each is None if it has no pairs."""

    audited: float | None
    planted: float | None

    def reaches(self, min_recall: float) -> bool:
        return all(recall is None or recall >= min_recall for recall in self)


class RecallAudit:
    """Ground-truth pairs for evaluating a similarity search over ``nodes``.

    Args:
        real_nodes: One row per ``node``, with its ``radius`` and ``direction``.
        probes: Maximum number of nodes to compare with all others, capped at one in twenty.
        max_planted: Maximum number of nodes to give a synthetic neighbour.
    """

    def __init__(
        self,
        real_nodes: DataFrame,
        angle: float,
        probes: int,
        max_planted: int,
        checkpoints: CheckpointManager,
    ):
        self.size = real_nodes.count()
        probe_nodes = _sample(
            real_nodes, self.size, min(probes, math.ceil(self.size / NODES_PER_PROBE))
        )
        self._true = checkpoints.save(
            _ground_truth_pairs(probe_nodes, real_nodes, angle)
        )
        origins = _sample(real_nodes, self.size, max_planted).selectExpr(
            "node AS origin",
            "xxhash64('partner', node) AS node",
            "0D AS radius",
            "direction",
        )
        neighbours = origins.mapInArrow(
            partial(_rotate_randomly, angle=angle), SYNTHETIC_NEIGHBOUR_SCHEMA
        )
        self._partners = checkpoints.save(
            neighbours.join(real_nodes, "node", "left_anti")
        )
        self.nodes = real_nodes.unionByName(self._partners.drop("origin"))

    def recall(self, pairs: DataFrame) -> Recall:
        """Compute recall from the (``node``, ``other``) pairs found by the search alone."""
        planted = self._partners.selectExpr("origin", "node", "true")
        expected = self._true.selectExpr("node", "other", "false AS planted").union(
            planted
        )
        hits = pairs.selectExpr("node", "other", "1 AS hit")
        recall_exprs = (
            f"avg(nvl(hit, 0)) FILTER (WHERE planted = {is_planted})"
            for is_planted in (False, True)
        )
        return Recall(
            *expected.join(hits, ["node", "other"], "left")
            .selectExpr(*recall_exprs)
            .first()
        )

    def completed(self, pairs: DataFrame) -> DataFrame:
        """Merge the search results with the ground-truth pairs, excluding synthetic nodes.

        Returns one row per (``high``, ``low``) node pair, with its ``cosine`` similarity.
        """
        for join_key in ("node", "other"):
            pairs = pairs.join(
                self._partners.selectExpr(f"node AS {join_key}"), join_key, "left_anti"
            )
        return (
            pairs.select(*self._true.columns)
            .union(self._true)
            .groupBy(
                F.expr("greatest(node, other) AS high"),
                F.expr("least(node, other) AS low"),
            )
            .agg(F.max("cosine").alias("cosine"))
        )


def _sample(nodes: DataFrame, n_nodes: int, n_samples: int) -> DataFrame:
    """Deterministically sample up to ``n_samples`` nodes, prefiltering to keep the sort small."""
    node_hash = F.xxhash64("node")
    stride = max(n_nodes // (2 * n_samples + 1), 1)
    return (
        nodes.filter(F.pmod(node_hash, F.lit(stride)) == 0)
        .orderBy(node_hash, "node")
        .limit(n_samples)
    )


def _ground_truth_pairs(probes: DataFrame, nodes: DataFrame, angle: float) -> DataFrame:
    """Find all neighbours of ``probes`` by brute force. The probes must fit in a broadcast."""
    probe_blocks = probes.mapInArrow(_pack_blocks, BLOCK_SCHEMA).withColumnRenamed(
        "block", "probes"
    )
    return (
        nodes.mapInArrow(_pack_blocks, BLOCK_SCHEMA)
        .join(F.broadcast(probe_blocks), "dimension")
        .mapInArrow(
            partial(_compare, angle=angle), "node BIGINT, other BIGINT, cosine FLOAT"
        )
        .filter("node <> other")
    )


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_NODES):
            for rows, directions in group_by_dimension(batch.slice(start, BLOCK_NODES)):
                block = {
                    "ids": rows["node"].to_numpy().tobytes(),
                    "radii": rows["radius"].to_numpy().tobytes(),
                    "directions": directions.tobytes(),
                }
                block_type = pa.struct(dict.fromkeys(block, pa.binary()))
                yield pa.record_batch(
                    {
                        "dimension": [directions.shape[1]],
                        "block": pa.array([block], block_type),
                    }
                )


def _unpack_block(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"].as_py(), np.int64)
    directions = np.frombuffer(block["directions"].as_py(), np.float32).reshape(
        len(ids), -1
    )
    return ids, np.frombuffer(block["radii"].as_py(), np.float64), directions


def _compare(
    batches: Iterable[pa.RecordBatch], angle: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probes, block in zip(batch["probes"], batch["block"]):
            ids, radii, directions = _unpack_block(probes)
            other_ids, other_radii, other_directions = _unpack_block(block)
            cosines = directions @ other_directions.T
            rows, columns = np.nonzero(within_angle(cosines, radii, other_radii, angle))
            yield pa.record_batch(
                {
                    "node": ids[rows],
                    "other": other_ids[columns],
                    "cosine": cosines[rows, columns],
                }
            )


def _rotate_randomly(
    batches: Iterable[pa.RecordBatch], angle: float
) -> Iterator[pa.RecordBatch]:
    """Rotate each direction by ``angle`` in a random plane. Drop 1-D rows, which cannot rotate."""
    for rows, directions in (
        group for batch in batches for group in group_by_dimension(batch)
    ):
        if directions.shape[1] > 1:
            orthogonal = np.random.default_rng(directions.shape).standard_normal(
                directions.shape
            )
            orthogonal -= directions * (orthogonal * directions).sum(
                axis=1, keepdims=True
            )
            orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
            rotated = pack_directions(
                math.cos(angle) * directions + math.sin(angle) * orthogonal
            )
            yield rows.drop_columns("direction").append_column("direction", rotated)
