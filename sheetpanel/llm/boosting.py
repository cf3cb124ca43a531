"""Gradient-boosted trees over small integer features, trained on a bounded sample and scored as a Spark expression.

Uses logistic loss with Newton steps, as in Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, exp, least, lit

from sheetpanel.llm.expressions import constant

# Feature values are clipped to NUM_BINS - 1.
NUM_BINS = 64

_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal `depth`. Node n has children 2n + 1 and, above its split threshold, 2n + 2."""

    depth: int
    trees: list[dict[str, list]]

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability. `features` should be an array that is cheap to evaluate repeatedly."""

        def add_leaf_value(log_odds: Column, tree: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                value = least(features[tree["features"][node]], lit(NUM_BINS - 1))
                return 2 * node + 1 + (value > tree["cuts"][node]).cast("int")

            leaf = aggregate(array_repeat(lit(0), self.depth), lit(0), select_child) - (
                2**self.depth - 1
            )
            return log_odds + tree["leaves"][leaf]

        trees = constant(
            self.trees,
            "array<struct<features array<int>, cuts array<int>, leaves array<double>>>",
        )
        return 1 / (1 + exp(-aggregate(trees, lit(0.0), add_leaf_value)))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    rounds: int = 50,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> tuple[Forest, np.ndarray]:
    """Train on the rows selected by `train_mask`. Return the forest and its predicted probabilities for all rows."""
    features = np.minimum(features, NUM_BINS - 1)
    row_indices = np.arange(len(labels))
    log_odds = np.zeros(len(labels))
    trees = []
    for _ in range(rounds):
        probabilities = _logistic(log_odds)
        residuals, hessians = train_mask * (
            labels - probabilities
        ), train_mask * probabilities * (1 - probabilities)
        nodes, tree = np.zeros(len(labels), int), {"features": [], "cuts": []}
        for level in range(depth):
            split_features, thresholds = _find_best_splits(
                features, nodes, 2**level, residuals, hessians
            )
            nodes = 2 * nodes + (
                features[row_indices, split_features[nodes]] > thresholds[nodes]
            )
            tree["features"] += split_features.tolist()
            tree["cuts"] += thresholds.tolist()
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, 2**depth) for weights in (residuals, hessians)
        )
        leaf_values = np.round(
            learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION), 4
        )
        log_odds += leaf_values[nodes]
        trees.append(tree | {"leaves": leaf_values.tolist()})
    return Forest(depth, trees), _logistic(log_odds)


def _find_best_splits(
    features: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node, using residual and Hessian histograms."""
    num_features = features.shape[1]
    bins = (
        (nodes[:, None] * num_features + np.arange(num_features)) * NUM_BINS + features
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(
            bins, np.repeat(weights, num_features), num_nodes * num_features * NUM_BINS
        )
        .reshape(num_nodes, num_features, NUM_BINS)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    left_score = cum_residual**2 / (cum_hessian + _L2_REGULARIZATION)
    right_score = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _L2_REGULARIZATION
    )
    return np.divmod(
        (left_score + right_score).reshape(num_nodes, -1).argmax(axis=1), NUM_BINS
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
