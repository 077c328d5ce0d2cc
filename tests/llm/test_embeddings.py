"""Test embedding near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightload.llm import embeddings
from nightload.llm.descent import NNDescentConfig
from nightload.llm.directions import pack_directions
from nightload.llm.embeddings import embedding_duplicates
from nightload.llm.recall import RecallAudit
from nightload.llm.steps import CheckpointManager
from tests.llm.support import collect_by_id, reference_components, make_corpus

COLUMNS = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_clusters(vectors: np.ndarray) -> dict[int, tuple[int, int]]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = {
        i: set(np.flatnonzero(row >= 0.9).tolist())
        for i, row in enumerate(normalized @ normalized.T)
    }
    return {
        i: (len(adjacency[i]) - 1, root)
        for i, root in reference_components(adjacency).items()
    }


def test_duplicates_dense_clusters_and_borderline_pairs_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(700, 32))
    # Exact duplicates, a dense cluster, a near-threshold cluster and isolated near-threshold pairs.
    groups = [(centres[:1], 40, 0), (centres[:1], 150, 0.02), (centres[:1], 120, 0.33)]
    groups += [(centres[1:200], 1, 0.48)]
    duplicates = [
        rng.normal(np.repeat(base, count, axis=0), noise)
        for base, count, noise in groups
    ]
    vectors = rng.permutation(np.concatenate([centres, *duplicates, 3 * centres[5:9]]))
    result = embedding_duplicates(
        make_corpus(spark, *enumerate(vectors.tolist()), columns=COLUMNS)
    )
    assert collect_by_id(result, "n_links", "component_id") == brute_force_clusters(
        vectors
    )


def test_clusters_at_threshold_distance_are_compared_blockwise(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_POINTS", 32)
    centres = np.pad([[1, 0], [0.9, 0.19**0.5]], [(0, 0), (0, 14)])
    clusters = np.random.default_rng(2).normal(np.repeat(centres, 200, axis=0), 0.002)
    vectors = np.concatenate([clusters, clusters[::7]])
    result = embedding_duplicates(
        make_corpus(spark, *enumerate(vectors.tolist()), columns=COLUMNS)
    )
    expected = brute_force_clusters(vectors)
    assert len({n_links for n_links, _ in expected.values()}) > 100
    assert collect_by_id(result, "n_links", "component_id") == expected


def test_nn_descent_recovers_from_poor_initialization(spark):
    vectors = np.random.default_rng(1).normal(size=(500, 5))
    df = make_corpus(spark, *enumerate(vectors.tolist()), columns=COLUMNS)
    result = embedding_duplicates(
        df, search=NNDescentConfig(cuttings=2, meeting_size=40, settled=0.02)
    )
    actual = collect_by_id(result, "n_links", "audited_recall")
    expected = brute_force_clusters(vectors)
    assert all(actual[i][0] <= expected[i][0] for i in expected)
    recall = sum(n for n, _ in actual.values()) / sum(n for n, _ in expected.values())
    assert recall >= 0.98 and abs(actual[0][1] - recall) < 0.01


def test_finds_rare_pairs_outside_probe_sample(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 64))
    unprobed_ids = [
        row.id for row in spark.range(400).orderBy(F.xxhash64("id")).tail(20)
    ]
    vectors[unprobed_ids[:10]] = rng.normal(vectors[unprobed_ids[10:]], 0.35)
    df = make_corpus(spark, *enumerate(vectors.tolist()), columns=COLUMNS)
    low_recall_config = NNDescentConfig(
        neighbours=2, cuttings=1, meeting_size=100, probes=130
    )
    result = embedding_duplicates(df, search=low_recall_config)
    assert collect_by_id(result, "n_links", "component_id") == brute_force_clusters(
        vectors
    )
    assert (
        result.first().audited_recall is None and result.first().planted_recall >= 0.98
    )


@pytest.mark.parametrize("cosine", [0.97, 0.91])
def test_dense_cluster_links_are_exact_without_materializing_pairs(
    spark, monkeypatch, cosine
):
    rng = np.random.default_rng(4)
    cluster = rng.normal(np.ones((2500, 64)), math.sqrt(1 / cosine - 1))
    vectors = rng.permutation(
        np.concatenate([cluster, cluster[:50], rng.normal(size=(500, 64))])
    )
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    row_counts = []
    original_save = CheckpointManager.save

    def save_and_count(checkpoints, df):
        saved_df = original_save(checkpoints, df)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(CheckpointManager, "save", save_and_count)
    actual = collect_by_id(
        embedding_duplicates(spark.createDataFrame(table)), "n_links", "component_id"
    )
    assert actual == brute_force_clusters(vectors)
    assert sum(n_links for n_links, _ in actual.values()) > 1000 * len(vectors)
    assert max(row_counts) < 10 * len(vectors)


def test_keeps_pairs_found_by_audit_and_drops_synthetic_pairs(spark):
    ids = np.arange(200)
    directions = pack_directions(np.repeat(np.eye(100), 2, axis=0))
    nodes = pa.table({"node": ids, "radius": np.zeros(200), "direction": directions})
    with CheckpointManager(spark) as checkpoints:
        audit = RecallAudit(
            spark.createDataFrame(nodes), math.acos(0.9), 3, 20, checkpoints
        )
        synthetic_df = audit.nodes.filter("node NOT BETWEEN 0 AND 199")
        max_cosines = [
            np.frombuffer(row.direction, np.float32).max()
            for row in synthetic_df.collect()
        ]
        assert max_cosines == pytest.approx([0.9] * 20)
        edges_df = synthetic_df.selectExpr("node", "-1L AS other", "1F AS cosine")
        assert audit.recall(edges_df) == (0, 0)
        pairs = audit.completed(edges_df).collect()
        assert [(high - low, low % 2, cosine) for high, low, cosine in pairs] == [
            (1, 0, 1)
        ] * 3


def test_duplicate_ids_resolve_to_max_vector(spark):
    rows = [
        (1, [0, 1]),
        (1, [1, 0]),
        (1, None),
        (2, [0, 1]),
        (3, [1, 0]),
        (4, [2]),
        (5, [3]),
    ]
    result = embedding_duplicates(make_corpus(spark, *rows, columns=COLUMNS))
    assert collect_by_id(result, "component_id") == {
        1: (1,),
        2: (2,),
        3: (1,),
        4: (4,),
        5: (4,),
    }


def test_recall_is_null_without_near_duplicates(spark):
    df = make_corpus(spark, *enumerate(np.eye(5).tolist()), columns=COLUMNS)
    result = embedding_duplicates(df, search=NNDescentConfig(probes=2))
    assert dict(result.dtypes)["audited_recall"] == "double"
    assert collect_by_id(result, "n_links", "audited_recall") == {
        i: (0, None) for i in range(5)
    }


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [1, "NaN"],
        ["Infinity", 1],
    ]
    valid_vector_rows = [
        (20, [1, 0]),
        (20, [1, 0]),
        (21, [1e300, 1e299]),
        (22, [1, 0, 0]),
        (None, [1, 0]),
    ]
    result = embedding_duplicates(
        make_corpus(
            spark, *enumerate(invalid_vectors), *valid_vector_rows, columns=COLUMNS
        )
    )
    singletons = {i: (0, i, True) for i in [*range(len(invalid_vectors)), 22]}
    linked = {20: (1, 20, True), 21: (1, 20, False)}
    assert (
        collect_by_id(result, "n_links", "component_id", "kept") == singletons | linked
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(make_corpus(spark, columns=COLUMNS)).collect() == []
