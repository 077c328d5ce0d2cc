"""A generalized additive model with pairwise interactions (Lou et al., 2013).

A row's log odds are a sum of lookup table entries, with one table per feature and one per selected
feature pair. The tables are trained by cyclic gradient boosting: shallow trees are fitted to each
term in round-robin order, so that feature order doesn't bias the attribution.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

# L2 regularization added to a leaf's Hessian sum, so leaves with few rows can't take large values.
LEAF_PRIOR = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    Attributes:
        bins: Maximum number of bins per feature.
        rounds: Number of boosting rounds, each fitting one tree per term.
        rate: Learning rate.
        depth: Maximum tree depth.
        pairs: Number of pairwise interactions to add.
    """

    bins: int = 64
    rounds: int = 40
    rate: float = 0.1
    depth: int = 2
    pairs: int = 6


@dataclass
class AdditiveModel:
    """An interpretable model with bin edges per feature and a log-odds lookup table per term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bin_indices = self.bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bin_indices[feature] for feature in term)]
        return sigmoid(logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_additive(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    edges = [_bin_edges(values, settings.bins) for values in features.T]
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(edges, intercept, {})
    bin_indices = model.bins(features)
    logits = np.full(len(labels), intercept)

    def fit_tree(term: Term) -> tuple[float, np.ndarray, np.ndarray]:
        shape = tuple(len(edges[feature]) + 1 for feature in term)
        flat_indices = np.ravel_multi_index(
            [bin_indices[feature] for feature in term], shape
        )
        probs = sigmoid(logits)
        histograms = [
            np.bincount(flat_indices, weights, np.prod(shape)).reshape(shape)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        gain, values = (
            _fit_univariate_tree(*histograms, settings.depth)
            if len(term) == 1
            else _fit_pairwise_tree(*histograms)
        )
        return gain, values, flat_indices

    def boost(terms: list[Term]) -> None:
        for term in terms * settings.rounds:
            _, values, flat_indices = fit_tree(term)
            model.tables[term] = model.tables.get(term, 0) + settings.rate * values
            logits[:] += settings.rate * values.ravel()[flat_indices]

    nonconstant_features = [
        feature for feature, thresholds in enumerate(edges) if len(thresholds)
    ]
    boost([(feature,) for feature in nonconstant_features])
    boost(
        sorted(
            combinations(nonconstant_features, 2), key=lambda pair: -fit_tree(pair)[0]
        )[: settings.pairs]
    )
    return model


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values: half at quantiles, half in the widest gaps."""
    unique_values = np.unique(values)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    quantiles = np.quantile(
        values, np.linspace(0, 1, max_bins // 2 + 1)[1:-1], method="lower"
    )
    widest_gap_indices = np.argsort(-np.diff(unique_values), kind="stable")[
        : max_bins // 2
    ]
    return midpoints[
        np.union1d(np.searchsorted(midpoints[:-1], quantiles), widest_gap_indices)
    ]


def _gain(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    return residuals**2 / (hessians + LEAF_PRIOR)


def _fit_univariate_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[float, np.ndarray]:
    """Fit a greedy tree to one feature's histograms and return its gain and per-bin values."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    if depth == 0 or len(residuals) == 1:
        return _gain(residual_sum, hessian_sum), np.full(
            len(residuals), residual_sum / (hessian_sum + LEAF_PRIOR)
        )
    left_sums = np.cumsum(residuals)[:-1], np.cumsum(hessians)[:-1]
    split = (
        np.argmax(
            _gain(*left_sums)
            + _gain(residual_sum - left_sums[0], hessian_sum - left_sums[1])
        )
        + 1
    )
    subtrees = [
        _fit_univariate_tree(residuals[s], hessians[s], depth - 1)
        for s in (slice(split), slice(split, None))
    ]
    return sum(gain for gain, _ in subtrees), np.concatenate(
        [values for _, values in subtrees]
    )


def _fit_pairwise_tree(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split per feature, using cumulative sums to try all split pairs."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        sums = histogram.cumsum(axis=0).cumsum(axis=1)
        top_left = sums[:-1, :-1]
        top = sums[:-1, -1:]
        left = sums[-1:, :-1]
        bottom_right = sums[-1, -1] - top - left + top_left
        return np.array([[top_left, top - top_left], [left - top_left, bottom_right]])

    residual_sums = sum_quadrants(residuals)
    hessian_sums = sum_quadrants(hessians)
    gains = _gain(residual_sums, hessian_sums).sum(axis=(0, 1))
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    leaf_values = residual_sums[:, :, row, column] / (
        hessian_sums[:, :, row, column] + LEAF_PRIOR
    )
    leaf_indices = (
        (np.arange(size) > split).astype(int)
        for size, split in zip(residuals.shape, (row, column))
    )
    return gains[row, column], leaf_values[np.ix_(*leaf_indices)]
