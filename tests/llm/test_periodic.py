"""Tests for periodic run detection against a brute-force search of all periods and positions."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightload.llm.periodic import longest_run, periodic_runs
from nightload.llm.queries import periodic_run_report
from nightload.llm.squares import find_runs
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    reference_run_report,
    reference_periodic_runs,
    random_words,
    split_words,
)
from tests.support import assert_rows


def find_periodic_runs(rows, min_words: int = 12):
    return rows.select("doc_id", periodic_runs(min_words).alias("it")).select(
        "doc_id", "it.*"
    )


def make_periodic_text(rng: random.Random) -> str:
    words = []
    for _ in range(rng.randrange(6)):
        pattern = random_words(rng, rng.randint(1, 9), rng.choice([2, 50]))
        words += (pattern * 15)[: rng.randrange(40)] + random_words(
            rng, rng.randrange(3)
        )
    return "".join(
        word + rng.choice([" ", "\n", " \t"]) for word in words * rng.choice([1, 1, 2])
    )


def test_runs_match_reference_for_all_short_binary_sequences():
    for length in range(12):
        for symbols in product("ab", repeat=length):
            assert find_runs(symbols) == reference_periodic_runs(symbols)


@given(st.lists(st.tuples(st.text("abc", max_size=6), st.integers(1, 6)), max_size=8))
@settings(max_examples=300, deadline=None)
def test_runs_match_reference_for_repeated_patterns(patterns):
    symbols = "".join(pattern * repeats for pattern, repeats in patterns)
    assert find_runs(symbols) == reference_periodic_runs(symbols)


def test_finds_nested_runs_in_fibonacci_word():
    previous, word = "a", "ab"
    while len(word) < 600:
        previous, word = word, word + previous
    assert len(find_runs(word)) > 400
    assert find_runs(word) == reference_periodic_runs(word)


@pytest.mark.parametrize("min_words", [2, 7, 12])
def test_skipping_non_periodic_spans_preserves_all_runs(spark, min_words):
    rng = random.Random(min_words)
    texts = dict(enumerate(make_periodic_text(rng) for _ in range(150)))
    actual = collect_by_id(
        find_periodic_runs(make_corpus(spark, *texts.items()), min_words), "runs"
    )
    expected = {
        i: reference_periodic_runs(split_words(text), min_words)
        for i, text in texts.items()
    }
    assert {i: list(map(tuple, runs)) for i, (runs,) in actual.items()} == expected


def test_report_matches_reference_including_edge_cases(spark):
    rng = random.Random(3)
    rows = [
        *enumerate(make_periodic_text(rng) for _ in range(100)),
        (None, "x " * 12),
        (200, None),
    ]
    rows += [(201, ""), (202, " \n"), (203, "é É " * 11), *[(204, "a A " * 6)] * 2]
    report_df = periodic_run_report(make_corpus(spark, *rows))
    assert_rows(
        report_df, *((i, *reference_run_report(split_words(text))) for i, text in rows)
    )
    assert_rows(periodic_run_report(make_corpus(spark)))


def test_collapsing_keeps_one_period_and_surrounding_whitespace(spark):
    text = "Menu:\n\n" + "home | shop |\n" * 4 + "Welcome  back."
    collapsed_df = find_periodic_runs(make_corpus(spark, (1, text))).select(
        "n_words", "text"
    )
    assert_rows(collapsed_df, (19, "Menu:\n\nhome | shop |\nWelcome  back."))


def test_longest_run_returns_first_on_tie(spark):
    runs_df = find_periodic_runs(make_corpus(spark, (1, "x " + "a b " * 6 + "c " * 12)))
    assert tuple(runs_df.select(longest_run(runs_df["runs"])).first()[0]) == (1, 12, 2)


def test_searches_long_texts_without_truncation(spark):
    pattern = " ".join(f"w{number}" for number in range(50_000))
    rows = (1, "la " * 200_000), (2, f"{pattern} {pattern}"), (3, pattern + " end" * 12)
    actual = collect_by_id(find_periodic_runs(make_corpus(spark, *rows)), "runs")
    expected = {1: [(0, 200_000, 1)], 2: [(0, 100_000, 50_000)], 3: [(50_000, 12, 1)]}
    assert {i: list(map(tuple, runs)) for i, (runs,) in actual.items()} == expected
