"""A generalised additive model with pairwise interactions (Lou et al., 2013) for binary labels.

The log-odds are a sum of lookup tables: one per binned feature and one for each of a few feature
pairs. The tables are learned by cyclic gradient boosting. Each step fits a shallow tree on one
feature or pair, scales it by the learning rate and adds it to that term's table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Model size and boosting hyperparameters."""

    bins: int = 32
    pairs: int = 6
    cycles: int = 40
    learning_rate: float = 0.1
    leaf_penalty: float = 5.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with upper bin ``edges`` per feature and a log-odds lookup table per term."""

    intercept: float
    edges: Sequence[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        return np.array(
            [np.searchsorted(*args) for args in zip(self.edges, features.T)]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """Return each binned sample's log-odds: the intercept plus its lookup table entries."""
        total = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            total += table[tuple(bins[list(term)])]
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row. Features must be finite."""
        return _logistic(self.log_odds(self.bins(features)))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    if not len(labels):
        return AdditiveModel(0.0, [np.empty(0)] * features.shape[1], {})
    positives = labels.sum()
    intercept = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    model = AdditiveModel(
        intercept,
        [_compute_bin_edges(values, config.bins) for values in features.T],
        {},
    )
    bins = model.bins(features)

    def fit_best_tree(term: Term, probs: np.ndarray) -> tuple[np.ndarray, float]:
        shape = tuple(len(model.edges[feature]) + 1 for feature in term)
        cells = np.ravel_multi_index(tuple(bins[list(term)]), shape)
        gradients, hessians = (
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in (labels - probs, probs * (1 - probs))
        )
        split_orders = [(0, 0)] if len(term) == 1 else [(0, 1), (1, 0)]
        trees = [
            _fit_histogram_tree(gradients, hessians, axes, config.leaf_penalty)
            for axes in split_orders
        ]
        return max(
            ((tree, (tree * gradients).sum()) for tree in trees), key=lambda fit: fit[1]
        )

    def boost(terms: Sequence[Term]) -> None:
        log_odds = model.log_odds(bins)
        for _ in range(config.cycles):
            for term in terms:
                step = (
                    config.learning_rate * fit_best_tree(term, _logistic(log_odds))[0]
                )
                model.tables[term] = model.tables.get(term, 0) + step
                log_odds += step[tuple(bins[list(term)])]

    boost([(feature,) for feature in range(len(bins))])
    probs = _logistic(model.log_odds(bins))
    pairs = sorted(
        combinations(range(len(bins)), 2),
        key=lambda pair: -fit_best_tree(pair, probs)[1],
    )
    boost(pairs[: config.pairs])
    return model


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each midway between two adjacent distinct values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_indices = np.unique(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _fit_histogram_tree(
    gradients: np.ndarray, hessians: np.ndarray, axes: Sequence[int], penalty: float
) -> np.ndarray:
    """Fit a tree that splits on ``axes`` in order and return each histogram cell's Newton step."""
    if not axes:
        return np.full(gradients.shape, gradients.sum() / (hessians.sum() + penalty))
    axis, *remaining_axes = axes
    if gradients.shape[axis] == 1:
        return _fit_histogram_tree(gradients, hessians, remaining_axes, penalty)
    other_axes = tuple(other for other in range(gradients.ndim) if other != axis)
    cum_grad = gradients.sum(other_axes).cumsum()
    cum_hess = hessians.sum(other_axes).cumsum()
    gains = cum_grad**2 / (cum_hess + penalty)
    gains += (cum_grad[-1] - cum_grad) ** 2 / (cum_hess[-1] - cum_hess + penalty)
    split = [gains[:-1].argmax() + 1]
    children = zip(np.split(gradients, split, axis), np.split(hessians, split, axis))
    return np.concatenate(
        [_fit_histogram_tree(*child, remaining_axes, penalty) for child in children],
        axis,
    )
