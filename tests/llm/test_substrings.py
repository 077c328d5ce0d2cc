"""Tests for substring deduplication against a brute-force search of all windows."""

import random

import numpy as np
import pytest

from nightload.llm import parcels, substrings
from nightload.llm.substrings import longest_shared_windows, remove_repeated_passages
from tests.llm.support import collect_by_id, make_corpus, random_words, split_words


def reference_substring_dedup(
    texts: dict[int, str | None], length: int
) -> dict[int, list[str]]:
    seen, deduped = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        removed_positions = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(length)
        }
        deduped[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        seen.update(windows)
    return deduped


@pytest.mark.parametrize("length", [2, 13])
def test_substring_dedup_matches_brute_force(spark, length):
    rng = random.Random(length)
    long_doc = random_words(rng, 30_000)
    # With a two-word vocabulary, windows of every length repeat by chance.
    texts = {
        i - 20: " ".join(random_words(rng, rng.randrange(120), 2)) for i in range(40)
    }
    texts |= {
        100: " ".join(long_doc),
        101: "\t\n".join(long_doc[500:900]),
        2**62: " ".join(long_doc[-13:]),
    }
    texts |= {
        102: None,
        103: "",
        104: " \n ",
        105: "é\u00a0x " * 40,
        106: " ".join(long_doc[:12]),
    }
    result_df = remove_repeated_passages(make_corpus(spark, *texts.items()), length)
    actual = collect_by_id(result_df, "text", "n_words", "removed")
    assert {
        i: split_words(text) for i, (text, *_) in actual.items()
    } == reference_substring_dedup(texts, length)
    for doc_id, (text, n_words, spans) in actual.items():
        assert n_words == len(split_words(texts[doc_id]))
        assert n_words - sum(span.end - span.start for span in spans) == len(
            split_words(text)
        )


def test_preserves_whitespace_and_ignores_self_matches_from_duplicate_rows(spark):
    rows = [
        (1, "a b c d e"),
        (1, "a b c d e"),
        (2, "x\n\na b  c d e\ty\nz"),
        (None, "y z"),
        (2, ""),
    ]
    assert collect_by_id(
        remove_repeated_passages(make_corpus(spark, *rows), 5), "text", "removed"
    ) == {
        1: ("a b c d e", []),
        2: ("x\n\ny\nz", [(1, 6)]),
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b c d e f g"), (2, "a b c d x y z"), (3, None)]]
)
def test_removes_nothing_when_no_candidates_remain(spark, rows):
    result_df = remove_repeated_passages(make_corpus(spark, *rows))
    assert collect_by_id(result_df, "text") == {
        doc_id: (text or "",) for doc_id, text in rows
    }


def test_window_length_doubles_until_no_duplicates_remain(spark):
    words = random_words(random.Random(0), 40)
    rows = [(i, " ".join(words[:count])) for i, count in enumerate([40, 17, 15, 4, 3])]
    actual = collect_by_id(longest_shared_windows(make_corpus(spark, *rows)), "n_words")
    assert actual == {0: (16,), 1: (16,), 2: (8,), 3: (4,)}


def test_colliding_windows_with_different_halves_are_not_duplicates():
    columns = {
        "name": [7, 7, 7],
        "half": [1, 2, 1],
        "doc": [1, 2, 3],
        "state": [0, 0, 0],
    }
    windows = {
        name: np.array(values, substrings.WINDOW_DTYPES[name])
        for name, values in columns.items()
    }
    substrings._mark_duplicate_windows(windows)
    assert windows["state"].tolist() == [
        substrings.SHARED,
        substrings.ALONE,
        substrings.LATER,
    ]


def test_hot_window_is_spread_across_buckets():
    columns = {"name": [7] * 1000, "doc": range(1000), "start": [0] * 1000}
    windows = {
        name: np.array(values, substrings.WINDOW_DTYPES[name])
        for name, values in columns.items()
    }
    blocks = substrings._partition_by_hash(
        windows, substrings._build_router(substrings.WINDOW, buckets=10)
    )
    assert max(map(len, blocks["state"].to_pylist())) < 200


def test_multi_stage_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    rng = random.Random(7)
    texts = {i: " ".join(random_words(rng, rng.randrange(60), 3)) for i in range(60)}
    actual = collect_by_id(
        remove_repeated_passages(make_corpus(spark, *texts.items()), 7), "text"
    )
    assert {
        i: split_words(text) for i, (text,) in actual.items()
    } == reference_substring_dedup(texts, 7)
