"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from nightload.llm.near_duplicates import drop_near_duplicates, near_duplicates
from nightload.llm.shingles import CirculantMinHasher, MinHashConfig
from tests.llm.support import (
    collect_by_id,
    reference_components,
    make_corpus,
    random_words,
)


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    neighbors = {
        i: {j for j, b in shingles.items() if a and 4 * len(a & b) >= 3 * len(a | b)}
        for i, a in shingles.items()
    }
    return {
        doc_id: (len(shingles[doc_id]), root)
        for doc_id, root in reference_components(neighbors).items()
    }


def make_edge_case_texts() -> dict[int, str | None]:
    rng = random.Random(1)
    base, passage, chain, long_doc = (
        random_words(rng, count) for count in (100, 60, 400, 20_000)
    )
    docs = [
        [word if rng.random() > 0.025 else f"x{i}" for word in base] for i in range(60)
    ]
    docs += [passage + random_words(rng, rng.randrange(5, 40)) for _ in range(80)]
    docs += [chain[start : start + 100] for start in range(0, 300, 10)]
    docs += [
        long_doc,
        long_doc[:16_000],
        long_doc[:14_000],
        list("abcdefg"),
        list("abcdefgh"),
    ]
    rng.shuffle(docs)
    edge_cases = [None, "", " ", "One  two", "one\ttwo", "one two three", "É", "é"]
    return dict(enumerate([*map(" ".join, docs), *edge_cases], start=-5))


# One row per band fills every bucket with false positives, which exercises the prefix filter.
@pytest.mark.parametrize("settings", [MinHashConfig(), MinHashConfig(bands=12, rows=1)])
def test_clusters_match_brute_force(spark, settings):
    texts = make_edge_case_texts()
    result_df = near_duplicates(make_corpus(spark, *texts.items()), settings)
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force_clusters(texts)


def test_keeps_one_complete_row_per_cluster(spark):
    docs_df = make_corpus(
        spark, (2, "a b"), (2, "a b"), (3, "A B"), (None, "c"), (4, None), (5, None)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_by_id(deduped_df, "text", "kept") == {
        2: ("a b", "extra"),
        4: (None, "extra"),
        5: (None, "extra"),
    }


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(make_corpus(spark)).collect() == []


def test_signature_match_rate_estimates_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(2**64, size=1000, dtype=np.uint64)
    hasher = CirculantMinHasher(MinHashConfig(bands=400))
    matches = hasher.signature(shingles[:800]) == hasher.signature(shingles[200:])
    assert matches.mean() == pytest.approx(0.6, abs=0.04)
