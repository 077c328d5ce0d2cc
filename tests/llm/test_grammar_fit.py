"""Test fitting of the grammar's rule weights. The abusive sentences are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from nightload.llm.abuse_grammar import Weights
from nightload.llm.grammar_fit import fit_weights
from nightload.llm.toxicity import PRIOR, ToxicityModel, fit_toxicity, trace_examples
from tests.support import make_df

LABELLED_TEXTS = {
    "We will beat them on Sunday.": 0,
    "They will destroy him in the final.": 0,
    "You are not a moron.": 0,
    "He said you are a loser.": 0,
    "A quiet day.": 0,
    "": 0,
    "I will kill you.": 1,
    "I will beat you after school.": 1,
    "You stupid idiot! Go hang yourself.": 1,
    "What a moron.": 1,
}


def make_examples(spark, labels_by_text: dict[str, int], copies: int = 1):
    rows = (
        (i, *example) for i, example in enumerate([*labels_by_text.items()] * copies)
    )
    return make_df(spark, "doc_id BIGINT, text STRING, label INT", *rows)


def log_odds(model: ToxicityModel, *texts: str) -> np.ndarray:
    return model.matches(pa.array(texts))[0] @ model.coefficients


@pytest.fixture(scope="module")
def fitted(spark) -> ToxicityModel:
    return fit_toxicity(make_examples(spark, LABELLED_TEXTS, copies=2))


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("We will beat them at home.", False),
        ("They will stab you.", True),
        ("You are an IDIOT!", True),
        ("You are not an idiot.", False),
        ("She said you are an idiot.", False),
        ("She said no. You idiot.", True),
        ("We won’t hurt you.", False),
    ],
)
def test_fitted_grammar_classifies_unseen_clauses(fitted, text, toxic):
    assert (log_odds(fitted, text) >= 0) == toxic


def test_trace_log_odds_and_gradients_match_grammar(spark):
    def score_with_grammar(params: np.ndarray) -> np.ndarray:
        weights = Weights(*np.exp(params[:-3]))
        return log_odds(
            ToxicityModel(weights=weights, coefficients=params[-3:]), *LABELLED_TEXTS
        )

    params = np.random.default_rng(0).normal(size=len(Weights()) + len(PRIOR))
    traces = trace_examples(make_examples(spark, LABELLED_TEXTS), ToxicityModel())
    assert traces.rules.any(axis=0).all()
    logits, jacobian = traces.log_odds(params)
    assert logits == pytest.approx(score_with_grammar(params))
    for delta, grad in zip(np.eye(len(params)) * 1e-6, jacobian.T):
        assert (score_with_grammar(params + delta) - logits) / 1e-6 == pytest.approx(
            grad, abs=1e-4
        )


def test_labels_override_prior_and_unused_rule_weights_are_unchanged(spark):
    strict_labels = {
        "He said you are a loser.": 1,
        "You are not a loser.": 0,
        "A quiet day.": 0,
    }
    traces = trace_examples(
        make_examples(spark, strict_labels, copies=30), ToxicityModel()
    )
    weights, coefficients = fit_weights(traces, Weights(), PRIOR)
    model = ToxicityModel(weights=weights, coefficients=coefficients)
    quoted = "Al says you jerk."
    assert log_odds(ToxicityModel(), quoted) < 0 < log_odds(model, quoted)
    assert weights[:4] == pytest.approx(Weights()[:4])
    with pytest.raises(ValueError, match="positive"):
        fit_weights(traces, Weights(negated=0), PRIOR)
