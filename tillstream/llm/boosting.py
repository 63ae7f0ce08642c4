"""Gradient-boosted trees for binary classification, fitted on a bounded sample and evaluated as a SQL expression.

Trees take Newton steps on the logistic loss (Friedman, "Greedy Function Approximation: A Gradient Boosting
Machine", 2001). Features are small integers, so the split search is exhaustive.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, when

_L2_REGULARIZATION = 1.0


class Split(NamedTuple):
    """An internal tree node. Rows with ``feature`` at most ``limit`` take the ``low`` branch. Leaves are floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: tuple[Split | float, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""

        def evaluate(node: Split | float) -> np.ndarray | float:
            if not isinstance(node, Split):
                return node
            return np.where(
                features[:, node.feature] <= node.limit,
                evaluate(node.low),
                evaluate(node.high),
            )

        return sum(map(evaluate, self.trees), np.zeros(len(features)))

    def margin_column(self, features: Column) -> Column:
        """Build the log-odds expression for an array column of features."""

        def to_column(node: Split | float) -> Column:
            if not isinstance(node, Split):
                return lit(node)
            return when(
                features[node.feature] <= node.limit, to_column(node.low)
            ).otherwise(to_column(node.high))

        return aggregate(
            array(*map(to_column, self.trees)), lit(0.0), lambda acc, leaf: acc + leaf
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_rounds: int = 30,
    max_depth: int = 3,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit boosted trees to a matrix of non-negative integer features and boolean labels."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(num_rounds):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, probs - labels, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += BoostedTrees((trees[-1],)).margins(features)
    return BoostedTrees(tuple(trees))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds.

    Uses Platt scaling (Platt, "Probabilistic Outputs for Support Vector Machines", 1999), lightly regularized
    towards the identity mapping.
    """
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    identity = np.array([1.0, 0.0])
    # A fixed upper bound on the Hessian guarantees that every step reduces the loss.
    inv_hessian_bound = np.linalg.inv(
        inputs.T @ inputs / 4 + _L2_REGULARIZATION * np.eye(2)
    )
    params, step = identity, identity
    while np.abs(step).max() > 1e-6:
        step = inv_hessian_bound @ (
            inputs.T @ (sigmoid(inputs @ params) - targets)
            + _L2_REGULARIZATION * (params - identity)
        )
        params = params - step
    return float(params[0]), float(params[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_gain = grad_sum**2 / (hess_sum + _L2_REGULARIZATION) + 0.1
    best_split = None
    for feature, values in enumerate(features.T if max_depth and len(features) else []):
        left_grad = np.bincount(values, gradients).cumsum()
        left_hess = np.bincount(values, hessians).cumsum()
        gains = left_grad**2 / (left_hess + _L2_REGULARIZATION)
        gains += (grad_sum - left_grad) ** 2 / (
            hess_sum - left_hess + _L2_REGULARIZATION
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(-learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION))
    left_mask = features[:, best_split[0]] <= best_split[1]
    children = [
        _grow_tree(
            features[mask],
            gradients[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (left_mask, ~left_mask)
    ]
    return Split(*best_split, *children)
