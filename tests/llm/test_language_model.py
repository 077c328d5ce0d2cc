"""Test language model scores against a pure-Python implementation of the smoothing formula."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nightload.llm import parcels
from nightload.llm.backoff import LANE_TOKENS
from nightload.llm.language_model import score_texts
from nightload.llm.queries import language_model_scores
from tests.llm.support import collect_by_id, make_corpus, random_words, split_words
from tests.support import assert_rows

START, END, UNKNOWN = " start", " end", " unknown"


def tokenize(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in split_words(text)] + [END]


class ReferenceModel:
    """Direct implementation of the n-gram model, without an automaton, hashing or blocks."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.counts = Counter(
            ngram[-n:] for ngram in ngrams for n in range(1, order + 1)
        )
        self.histories = Counter()
        self.tried = Counter()
        self.new = Counter()
        for ngram, count in self.counts.items():
            self.histories[ngram[:-1]] += count
        for ngram, count in self.counts.items():
            bucket = len(ngram), (self.histories[ngram[:-1]] - 1).bit_length()
            self.tried[bucket] += count
            self.new[bucket] += count == 1
        self.known = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize(text)
        return [
            tuple(padded[i : i + self.order])
            for i in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (history_count + len(self.known) + 1)
        if not history_count:
            return self.probability(ngram[1:])
        bucket = len(ngram), history_count.bit_length()
        backoff = (self.new[bucket] + 1) / (self.tried[bucket] + 2)
        return (1 - backoff) * self.counts[
            ngram
        ] / history_count + backoff * self.probability(ngram[1:])

    def figures(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.histories[()],
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def make_varied_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    texts = [
        " ".join(random_words(rng, rng.randrange(30), rng.choice([3, 40])))
        for _ in range(120)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "W1 w1\vW1",
        "É é x",
        "end start </s>",
        "same text",
    ] * 3
    texts += [
        " ".join(random_words(rng, n, 12))
        for n in (LANE_TOKENS - 1, LANE_TOKENS, 20_000)
    ]
    return dict(enumerate([*texts, "only", "here", "unseen words w1"]))


def assert_matches_reference_model(
    spark, texts: dict[int, str | None], order: int
) -> None:
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id % 3], order
    )
    scores_df = score_texts(
        make_corpus(spark, *texts.items()), F.expr("doc_id % 3 > 0"), order
    )
    actual = collect_by_id(
        scores_df, "n_tokens", "n_known", "train_tokens", "unigram_score", "score"
    )
    assert actual == {
        i: pytest.approx(model.figures(text), rel=1e-9) for i, text in texts.items()
    }


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_scores_match_reference_model(spark, order):
    assert_matches_reference_model(spark, make_varied_texts(), order)


def test_multi_hop_count_distribution_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    assert_matches_reference_model(spark, make_varied_texts(), 2)


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(list(make_varied_texts().values()), 3)
    for history in [
        (START, START),
        (START, "w1"),
        ("w1", "w2"),
        ("only", "w1"),
        ("w1", UNKNOWN),
    ]:
        total = sum(
            model.probability((*history, token)) for token in [*model.known, UNKNOWN]
        )
        assert total == pytest.approx(1)


def test_scrambled_word_order_increases_perplexity(spark):
    rows = [(i, "the cat sat on the mat") for i in range(5)]
    rows += [(5, "the cat sat on the mat"), (6, "mat the on sat cat the")]
    actual = collect_by_id(
        score_texts(make_corpus(spark, *rows), F.expr("doc_id < 5")), "perplexity"
    )
    assert actual[5][0] < 1.2 < 10 < actual[6][0]


def test_counts_include_duplicate_rows_and_null_ids(spark):
    scores_df = score_texts(
        make_corpus(spark, (1, "a"), (1, "a"), (1, "b c"), (None, None)), order=2
    )
    counts_df = scores_df.select("doc_id", "n_tokens", "n_known", "train_tokens")
    assert_rows(counts_df, (1, 2, 2, 8), (1, 2, 2, 8), (1, 3, 3, 8), (None, 1, 1, 8))


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_texts(
        make_corpus(spark, (1, "a b")), F.lit(None).cast("boolean")
    )
    assert_rows(untrained_df, (1, False, 3, 0, 0.0, 0.0, 0, 1.0))
    empty_df = score_texts(make_corpus(spark))
    assert (empty_df.count(), empty_df.dtypes) == (0, untrained_df.dtypes)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_df = language_model_scores(spark, data_dir).filter("held_out")
    score, base_score = held_out_df.select(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
