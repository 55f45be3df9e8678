"""A small decision tree for binary classification, with vectorised prediction."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf that predicts ``label``, or a split that routes values <= ``threshold`` to ``low``."""

    label: bool
    feature: int = 0
    threshold: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted label for each row."""
        labels = np.full(len(features), self.label)
        if self.low is not None and len(features):
            is_low = features[:, self.feature] <= self.threshold
            labels[is_low] = self.low.predict(features[is_low])
            labels[~is_low] = self.high.predict(features[~is_low])
        return labels


def fit_decision_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> DecisionTree:
    """Fit a tree, splitting while Gini impurity decreases.

    Ties go to the first feature and to label 1.
    """
    num_rows = len(labels)
    positives = int(labels.sum())
    leaf = DecisionTree(2 * positives >= num_rows)
    if not max_depth or positives in (0, num_rows):
        return leaf

    order = np.argsort(features, axis=0, kind="stable").T
    values = np.take_along_axis(features.T, order, axis=1)
    num_low = np.arange(1, num_rows)
    low_pos = labels[order].cumsum(axis=1)[:, :-1]
    high_pos = positives - low_pos
    impurity = low_pos * (1 - low_pos / num_low) + high_pos * (
        1 - high_pos / (num_rows - num_low)
    )
    is_valid_split = (values[:, 1:] > values[:, :-1]) & (
        np.minimum(num_low, num_rows - num_low) >= min_leaf
    )
    impurity[~is_valid_split] = np.inf
    feature, split_index = np.unravel_index(impurity.argmin(), impurity.shape)
    if impurity[feature, split_index] >= positives * (1 - positives / num_rows):
        return leaf

    threshold = values[feature, split_index : split_index + 2].mean()
    is_low = features[:, feature] <= threshold
    children = [
        fit_decision_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    ]
    if children[0] == children[1]:
        return children[0]
    return DecisionTree(leaf.label, int(feature), float(threshold), *children)
