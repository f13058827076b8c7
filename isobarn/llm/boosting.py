"""Gradient-boosted trees, trained on a dataset of bounded size and scored with a single SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

LEVELS = 64
"""Number of bins per feature. Feature values are integers in [0, LEVELS)."""

_SHRINKAGE, _RIDGE, _LEAST_GAIN = 0.4, 1.0, 0.5


class Split(NamedTuple):
    """A tree node that routes rows with feature value <= `cut` to `low` and the rest to `high`. Leaves are floats."""

    feature: int
    cut: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to a margin, which `slope` and `intercept` map to calibrated log odds."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int = 40,
        max_depth: int = 4,
    ) -> "BoostedTrees":
        """Train with Newton boosting to minimize log loss."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(rounds):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(features, labels - probs, probs * (1 - probs), max_depth)
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy with Platt scaling fitted on held-out rows. Empty input gives the identity calibration."""
        inputs = np.column_stack([self._margins(features), np.ones(len(labels))])
        n_positive = labels.sum()
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        prior, coefs = np.array([1.0, 0.0]), np.zeros(2)
        for _ in range(50):
            probs = sigmoid(inputs @ coefs)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + _RIDGE * np.eye(2)
            coefs += np.linalg.solve(
                hessian, inputs.T @ (targets - probs) + _RIDGE * (prior - coefs)
            )
        return replace(self, slope=float(coefs[0]), intercept=float(coefs[1]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self.slope * self._margins(features) + self.intercept)

    def as_sql(self, feature_cols: Sequence[str]) -> str:
        """Build a SQL expression that computes `probabilities` from the given feature columns."""

        def to_sql(node: Split | float) -> str:
            if isinstance(node, Split):
                return f"if({feature_cols[node.feature]} <= {node.cut}, {to_sql(node.low)}, {to_sql(node.high)})"
            return f"{node!r}D"

        # Codegen would compile a plain sum into a single method too large for the JVM to optimize.
        margin = f"aggregate(array({', '.join(map(to_sql, self.trees))}), 0D, (total, leaf) -> total + leaf)"
        return f"1 / (1 + exp(-({self.slope!r}D * {margin} + {self.intercept!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Split | float:
    resid_sum = residuals.sum()
    hess_sum = hessians.sum()
    leaf_value = float(_SHRINKAGE * resid_sum / (hess_sum + _RIDGE))
    if max_depth == 0:
        return leaf_value
    n_features = features.shape[1]
    bins = (features + LEVELS * np.arange(n_features)).ravel()
    low_resid, low_hess = (
        np.bincount(bins, np.repeat(values, n_features), n_features * LEVELS)
        .reshape(n_features, LEVELS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    split_scores = low_resid**2 / (low_hess + _RIDGE) + (
        resid_sum - low_resid
    ) ** 2 / (hess_sum - low_hess + _RIDGE)
    feature, threshold = map(
        int, np.unravel_index(split_scores.argmax(), split_scores.shape)
    )
    if (
        split_scores[feature, threshold] - resid_sum**2 / (hess_sum + _RIDGE)
        < _LEAST_GAIN
    ):
        return leaf_value
    is_low = features[:, feature] <= threshold
    children = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], max_depth - 1)
        for mask in (is_low, ~is_low)
    )
    return Split(feature, threshold, *children)


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray:
    if isinstance(node, Split):
        is_low = features[:, node.feature] <= node.cut
        return np.where(
            is_low,
            _predict_tree(node.low, features),
            _predict_tree(node.high, features),
        )
    return np.full(len(features), node)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2
