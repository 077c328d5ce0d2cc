"""Jointly fit the abuse grammar's rule weights and the log-odds coefficients for its matches."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightload.llm.abuse_grammar import RULE_PRIMES, Weights
from nightload.llm.additive import sigmoid

# An example parsed with ``RULE_PRIMES`` as weights, giving each match's rules and word weight.
TRACE_SCHEMA = "doc_id BIGINT, label INT, tokens BIGINT, rules ARRAY<BIGINT>, strengths ARRAY<DOUBLE>"
MAX_STEPS, SMALLEST_STEP = 100, 1e-6


def log_odds_features(
    matched_weight: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Return each text's features: intercept, log1p(matched weight) and sqrt(weight per token)."""
    density = np.sqrt(matched_weight / token_counts.clip(1))
    return np.column_stack(
        [np.ones(len(matched_weight)), np.log1p(matched_weight), density]
    )


@dataclass(frozen=True)
class Traces:
    """Labelled texts, reduced to the data needed to score them under any weights.

    ``owners``, ``strengths`` and ``rules`` have one entry per match: the index of its text, the
    weight of its word, and a boolean mask of the rules that apply.
    """

    labels: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray
    strengths: np.ndarray
    rules: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Traces":
        match_counts = pc.list_value_length(table["rules"]).to_numpy()
        prime_products = pc.list_flatten(table["rules"]).to_numpy()
        return cls(
            table["label"].to_numpy(),
            table["tokens"].to_numpy(),
            np.repeat(np.arange(len(table)), match_counts),
            pc.list_flatten(table["strengths"]).to_numpy(),
            prime_products[:, None] % np.array(RULE_PRIMES) == 0,
        )

    def log_odds(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text log odds and the Jacobian, given log weights followed by coefficients."""
        log_weights, coefficients = np.split(parameters, [len(RULE_PRIMES)])
        match_scores = self.strengths * np.exp(self.rules @ log_weights)
        matched_weight = self._per_text(match_scores)
        features = log_odds_features(matched_weight, self.tokens)
        log_matched_grad = coefficients[1:] @ [
            matched_weight / (1 + matched_weight),
            features[:, 2] / 2,
        ]
        match_grads = (
            match_scores / matched_weight[self.owners] * log_matched_grad[self.owners]
        )
        rule_grads = (
            self._per_text(match_grads * rule_mask) for rule_mask in self.rules.T
        )
        return features @ coefficients, np.column_stack([*rule_grads, features])

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.labels))


def fit_weights(
    traces: Traces, weights: Weights, coefficients: tuple[float, ...]
) -> tuple[Weights, tuple[float, ...]]:
    """Return MAP weights and coefficients under a unit normal prior centred on the given ones.

    Weights must be positive and are fitted in log space with damped Gauss-Newton steps. A rule
    that no example uses keeps its initial weight.
    """

    def loss(parameters: np.ndarray) -> float:
        logits, _ = traces.log_odds(parameters)
        log_loss = np.logaddexp(0, logits) - traces.labels * logits
        return log_loss.sum() + np.square(parameters - prior).sum() / 2

    if min(weights) <= 0:
        raise ValueError("only positive weights can be fitted")
    fitted = prior = np.concatenate([np.log(weights), coefficients])
    for _ in range(MAX_STEPS):
        logits, jacobian = traces.log_odds(fitted)
        probs = sigmoid(logits)
        current_loss = loss(fitted)
        hessian = (jacobian.T * probs * (1 - probs)) @ jacobian + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, jacobian.T @ (traces.labels - probs) + prior - fitted
        )
        step /= max(1, np.abs(step).max())
        while (
            np.abs(step).max() >= SMALLEST_STEP and loss(fitted + step) > current_loss
        ):
            step /= 2
        if np.abs(step).max() < SMALLEST_STEP:
            break
        fitted = fitted + step
    log_weights, coefficients = np.split(fitted, [len(weights)])
    return Weights(*np.exp(log_weights).tolist()), tuple(coefficients.tolist())
