"""Test the quality and toxicity classifiers. The abusive sentences are synthetic test data."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from nightload.llm.additive import BoostingConfig, fit_additive, sigmoid
from nightload.llm.labels import training_examples
from nightload.llm.quality import (
    FEATURES,
    drop_low_quality,
    fit_quality,
    quality_score,
    text_features,
)
from nightload.llm.toxicity import ToxicityModel, fit_toxicity, toxicity
from nightload.llm.transducers import Transducer
from tests.llm.support import collect_by_id, make_corpus, random_words
from tests.support import make_df

EDGE_CASE_ROWS = [(1, None), (2, ""), (3, " \n"), (3, " \n"), (None, "é " * 100_000)]


def make_labelled_examples(spark, texts: list[str], labels: list[int]):
    labels_df = make_df(spark, "doc_id BIGINT, mark INT", *enumerate(labels))
    return training_examples(make_corpus(spark, *enumerate(texts)), labels_df, "mark")


def test_training_examples_are_capped_and_exclude_invalid_and_held_out_rows(spark):
    df = make_corpus(spark, *((i, "text") for i in [*range(50), 0, None]))
    label_rows = [(i, i % 3) for i in range(500)] + [(0, 1), (None, 1), (1, None)]
    labels_df = make_df(spark, "doc_id BIGINT, mark INT", *label_rows)
    expected_ids = {i for i in range(50) if i % 3 < 2 and crc32(str(i).encode()) % 5}
    assert set(collect_by_id(training_examples(df, labels_df, "mark"))) == expected_ids
    assert (
        len(collect_by_id(training_examples(df, labels_df, "mark", max_examples=7)))
        == 7
    )


def test_features_are_computed_per_text():
    _, features, empty_features = text_features(
        pa.array(["b", "a b\na b\n\nLONG#1.", ""])
    )
    assert dict(zip(FEATURES, features)) == pytest.approx(
        {
            **{
                "upper_case": 4 / 16,
                "digits": 1 / 16,
                "sentence_marks": 1 / 16,
                "other_marks": 0,
            },
            **{
                "symbols": 1 / 16,
                "line_breaks": 3 / 16,
                "beyond_ascii": 0,
                "log_words": np.log(6),
            },
            **{"word_length": 11 / 5, "short_words": 4 / 5, "distinct_words": 3 / 5},
            **{
                "commonest_word": 1 / 5,
                "distinct_word_pairs": 3 / 4,
                "commonest_word_pair": 1 / 4,
            },
            **{"distinct_lines": 2 / 3, "commonest_line": 1 / 3},
        }
    )
    assert not empty_features.any()


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def held_out_accuracy(n_pairs: int) -> float:
        model = fit_additive(
            features[:3000], labels[:3000], BoostingConfig(pairs=n_pairs)
        )
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    assert held_out_accuracy(n_pairs=0) < 0.6
    assert held_out_accuracy(n_pairs=1) > 0.95


def test_drops_low_quality_rows_and_preserves_columns(spark):
    rng = random.Random(0)
    texts = [
        " ".join(random_words(rng, 50, 3 if i % 4 == 0 else 5000)) for i in range(240)
    ]
    model = fit_quality(
        make_labelled_examples(spark, texts[:200], [int(i % 4 > 0) for i in range(200)])
    )
    df = make_corpus(spark, *list(enumerate(texts))[200:])
    filtered_df = drop_low_quality(df, model, 0.5)
    assert filtered_df.columns == df.columns
    assert set(collect_by_id(filtered_df)) == {i for i in range(200, 240) if i % 4}


def test_untrained_models_score_edge_cases_and_empty_input(spark):
    empty_df = make_labelled_examples(spark, [], [])
    score_cols = quality_score(fit_quality(empty_df)), toxicity(fit_toxicity(empty_df))
    non_toxic = (pytest.approx(0.047, abs=0.001), 0, None)
    assert make_corpus(spark, *EDGE_CASE_ROWS).select(*score_cols).collect() == [
        (0.5, non_toxic)
    ] * len(EDGE_CASE_ROWS)
    assert make_corpus(spark).select(*score_cols).collect() == []


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(0)
    first, second = (
        Transducer(
            [
                [(rng.randrange(4), rng.randrange(3), rng.random()) for _ in "abc"]
                for _ in "wxyz"
            ]
        )
        for _ in range(2)
    )
    symbols = rng.choices(range(3), k=200)
    intermediate, weights = zip(*first.run(symbols))
    expected = [
        (output, a * b) for a, (output, b) in zip(weights, second.run(intermediate))
    ]
    assert list(first.then(second).run(symbols)) == expected


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You are an IDIOT!", True),
        ("You are not an idiot.", False),
        ("It is not fair, idiot.", True),
        ("She said you are an idiot.", False),
        ("She said no. You idiot.", True),
        ("The sign read “go home. you idiot” in red.", False),
        ('A stray " mark\nyou idiot', True),
        ("I will kill you.", True),
        ("I won’t hurt you.", False),
        ("I will never hurt you.", False),
        ("I will kill the process for you.", False),
    ],
)
def test_toxicity_depends_on_clause_context(text, toxic):
    model = ToxicityModel()
    features, _ = model.matches(pa.array(["She said not", text]))
    assert (sigmoid(features @ model.coefficients) >= 0.5).tolist() == [False, toxic]


def test_learns_insults_and_ignores_cooccurring_words_in_duplicated_text(spark):
    rng = random.Random(0)
    insults = ["zorg", "blörp", "gnax"]
    rare_words = [f"rare{i}" for i in range(30)]
    word_lists = [
        random_words(rng, 40, 300) + (rng.sample(insults, 2) if i < 60 else [])
        for i in range(400)
    ]
    texts = [*map(" ".join, word_lists), *[" ".join([*rare_words, "zorg"])] * 40]
    model = fit_toxicity(
        make_labelled_examples(
            spark, texts, [int(not 60 <= i < 400) for i in range(440)]
        )
    )
    assert set(model.insults) == set(insults)

    df = make_corpus(
        spark, (1, "w1 " * 50_000 + ". w2 Blörp gnax!"), (2, " ".join(rare_words))
    )
    scores_df = df.select("doc_id", toxicity(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    actual = collect_by_id(scores_df, "score", "worst_clause")
    assert actual[1][0] > 0.5 > actual[2][0]
    assert actual[1][1] == "w2 blörp gnax"


def test_insult_lexicon_size_is_not_capped(spark):
    text_expr = "concat_ws(' ', transform(sequence(0, 9), n -> concat('bad', id div 3, 'x', n)))"
    train_df = spark.range(6300).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", "1 AS label"
    )
    assert len(fit_toxicity(train_df).insults) == 21_000


def test_learned_insults_match_reference_counts(spark):
    rng = random.Random(1)
    toxic = [{*random_words(rng, 25, 150), *random_words(rng, 2, 8)} for _ in range(60)]
    non_toxic = [set(random_words(rng, 5, 150)) for _ in range(200)]
    toxic_counts = {
        word: sum(word in text for text in toxic) for word in set().union(*toxic)
    }
    toxic_rates = {
        word: n / (n + sum(word in text for text in non_toxic) + 1)
        for word, n in toxic_counts.items()
    }
    attributions = {
        word: 1
        for word, n in toxic_counts.items()
        if n >= 3 and toxic_rates[word] >= 0.6
    }
    for _ in range(3):
        totals = [
            (text, sum(attributions.get(word, 0) for word in text)) for text in toxic
        ]
        attributions = {
            word: sum(weight / total for text, total in totals if word in text)
            / (toxic_counts[word] + 1)
            for word, weight in attributions.items()
        }
    expected = {
        word: toxic_rates[word]
        for word, weight in attributions.items()
        if weight >= 0.05
    }
    assert 0 < len(expected) < len(attributions)
    rows = (
        (i, " ".join(words), int(i < 60)) for i, words in enumerate(toxic + non_toxic)
    )
    train_df = make_corpus(
        spark, *rows, columns="doc_id BIGINT, text STRING, label INT"
    )
    train_df = train_df.select("doc_id", "text", "label")
    assert fit_toxicity(train_df).insults == pytest.approx(expected)


def test_worst_clause_tie_resolves_to_last_in_code_point_order(spark):
    df = make_corpus(spark, (1, "You moron. You idiot."), (2, "You idiot. You moron."))
    assert (
        df.select(toxicity(ToxicityModel())["worst_clause"]).collect()
        == [("you moron",)] * 2
    )


def test_keeps_rows_with_score_equal_to_threshold(spark):
    untrained_model = fit_quality(make_labelled_examples(spark, [], []))
    assert (
        drop_low_quality(
            make_corpus(spark, (1, "any text")), untrained_model, 0.5
        ).count()
        == 1
    )
