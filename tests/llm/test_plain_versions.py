"""Tests for exact deduplication, mixing and quality scoring against pure-Python references."""

import math
import random
import re
import struct
from bisect import bisect_left
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import cycle, pairwise

import pytest
import xxhash

from nightload.llm.additive import AdditiveModel
from nightload.llm.exact import exact_duplicates
from nightload.llm.quality import (
    BYTE_CLASSES,
    drop_low_quality,
    fit_quality,
    quality_score,
)
from nightload.llm.queries import standard_mix
from tests.llm.support import collect_by_id, make_corpus, split_words
from tests.support import make_df

COLUMNS = "doc_id BIGINT, text STRING, source STRING"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate many similar texts with null and duplicate IDs, about half from one source."""
    rng, fragments = random.Random(0), [
        "a",
        "Bé",
        "word",
        "7.",
        "#,",
        " ",
        " ",
        "\t ",
        "\n",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 3, 40])))
        for _ in range(400)
    ]
    sources = rng.choices(
        ["Z", "a", "b", "é", None], [1, 10, 4, 2, 3], k=len(texts) + 2
    )
    texts += [None, "long text\n" * 2000]
    edge_case_ids = [None, *range(20)]
    ids = [*rng.choices(edge_case_ids, k=60), *range(100, 100 + len(texts) - 60)]
    return list(zip(ids, texts, sources))


def deduplicate_by_id(rows: list[tuple]) -> dict[int, tuple]:
    """Return the maximum (text, source) pair for each non-null ID, with nulls sorting first."""
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[1:]]
    )
    return {
        doc_id: (text, source)
        for doc_id, text, source in sorted_rows
        if doc_id is not None
    }


def reference_features(text: str | None) -> list[float]:
    def compute_repetition_stats(items: list) -> tuple[float, float]:
        counts, size = Counter(items), max(len(items), 1)
        return len(counts) / size, (max(counts.values(), default=1) - 1) / size

    raw = (text or "").encode()
    words = raw.split()
    lines = [line.strip() for line in raw.split(b"\n") if line.strip()]
    return [
        *(
            sum(byte in byte_class for byte in raw) / max(len(raw), 1)
            for byte_class in BYTE_CLASSES.values()
        ),
        math.log1p(len(words)),
        sum(map(len, words)) / max(len(words), 1),
        sum(len(word) <= 3 for word in words) / max(len(words), 1),
        *compute_repetition_stats(words),
        *compute_repetition_stats(list(pairwise(words))),
        *compute_repetition_stats(lines),
    ]


def test_exact_duplicate_groups_match_reference(spark, rows):
    groups = defaultdict(list)
    for doc_id, (text, _) in deduplicate_by_id(rows).items():
        groups[re.sub(rb"\s+", b" ", (text or "").encode())].append(doc_id)
    result_df = exact_duplicates(make_corpus(spark, *rows, columns=COLUMNS))
    assert collect_by_id(result_df, "keep_id", "group_size", "kept", "text_sha256") == {
        doc_id: (min(ids), len(ids), doc_id == min(ids), sha256(text).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_mix_matches_cyclic_sampling_of_each_source(spark, rows):
    def hash_doc_id(doc_id: int) -> int:
        id_hash = xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
        return int.from_bytes(
            xxhash.xxh64_digest(struct.pack("<i", 0), id_hash), signed=True
        )

    sizes = defaultdict(dict)
    for doc_id, (text, source) in deduplicate_by_id(rows).items():
        sizes[source][doc_id] = len(split_words(text))
    totals = {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    budget, expected = 1.5 * sum(totals.values()), {}
    for source in sorted(sizes, key=lambda name: totals[name] / weights[name]):
        target = min(
            budget * weights[source] / sum(weights.values()), 2 * totals[source]
        )
        budget, sampled, doc_ids = (
            budget - target,
            Counter(),
            cycle(sorted(sizes[source], key=hash_doc_id)),
        )
        del weights[source]
        while remaining := math.floor(target + 0.5) - sampled.total():
            sampled[doc_id := next(doc_ids)] += min(sizes[source][doc_id], remaining)
        expected |= {
            i: (totals[source], pytest.approx(target), sampled[i])
            for i in sizes[source]
        }
    plan_df = standard_mix(make_corpus(spark, *rows, columns=COLUMNS))
    assert collect_by_id(plan_df, "source_size", "target", "taken") == expected


def test_quality_scores_match_reference(spark, rows):
    labelled = [
        (i, text or "", int("word" in (text or "")))
        for i, (_, text, _) in enumerate(rows)
    ]
    model = fit_quality(
        make_df(spark, "doc_id BIGINT, text STRING, label INT", *labelled)
    )
    assert {len(term) for term in model.tables} == {1, 2}
    scored = (
        make_corpus(spark, *rows, columns=COLUMNS)
        .select("text", quality_score(model))
        .collect()
    )
    assert len(scored) == len(rows)
    for text, score in scored:
        bins = list(map(bisect_left, model.edges, reference_features(text)))
        log_odds = sum(
            table[tuple(bins[n] for n in term)] for term, table in model.tables.items()
        )
        assert score == pytest.approx(1 / (1 + math.exp(-model.intercept - log_odds)))


def test_quality_threshold_is_inclusive(spark):
    constant_model = AdditiveModel([], 0.0, {})
    docs_df = make_corpus(spark, (1, "a"))
    assert drop_low_quality(docs_df, constant_model, 0.5).count() == 1
    assert (
        drop_low_quality(docs_df, constant_model, math.nextafter(0.5, 1)).count() == 0
    )
