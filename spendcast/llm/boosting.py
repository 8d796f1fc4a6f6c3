"""Gradient-boosted trees that are fitted on a bounded sample and evaluated as a single SQL expression.

Trees are fitted using the negative gradient and Hessian of the logistic loss (Friedman, "Greedy Function
Approximation", 2001). Unlike a fitted MLlib model, the expression can score array elements
within a row, so candidates do not need to be exploded and regrouped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """Internal tree node. Rows whose feature is at most ``limit`` go to ``low``, others to ``high``. Leaves are floats."""

    feature: int
    limit: float
    low: Split | float
    high: Split | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 40,
    depth: int = 4,
    learning_rate: float = 0.5,
) -> tuple[Split | float, ...]:
    """Fit trees whose leaf values sum to the log-odds of the label. ``features`` has one row per label."""
    binned_features = [np.unique(column, return_inverse=True) for column in features.T]

    def grow_tree(rows: np.ndarray, remaining_depth: int) -> Split | float:
        grad = neg_gradients[rows].sum()
        hess = hessians[rows].sum()
        best_gain = grad**2 / (hess + _L2_PENALTY) + _MIN_SPLIT_GAIN
        best_split = None
        for feature, (thresholds, bins) in enumerate(
            binned_features if remaining_depth else ()
        ):
            low_grad, low_hess = (
                np.bincount(bins[rows], stat[rows]).cumsum()
                for stat in (neg_gradients, hessians)
            )
            gains = low_grad**2 / (low_hess + _L2_PENALTY) + (
                grad - low_grad
            ) ** 2 / (hess - low_hess + _L2_PENALTY)
            if gains.max() > best_gain:
                best_gain = gains.max()
                best_split = (feature, float(thresholds[gains.argmax()]))
        if best_split is None:
            return float(learning_rate * grad / (hess + _L2_PENALTY))
        low = features[rows, best_split[0]] <= best_split[1]
        return Split(
            *best_split,
            grow_tree(rows[low], remaining_depth - 1),
            grow_tree(rows[~low], remaining_depth - 1),
        )

    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probs = sigmoid(margins)
        neg_gradients, hessians = labels - probs, probs * (1 - probs)
        trees.append(grow_tree(np.arange(len(labels)), depth))
        margins += predict_margins(trees[-1:], features)
    return tuple(trees)


def predict_margins(trees: Sequence[Split | float], features: np.ndarray) -> np.ndarray:
    """Return the raw margin of each row, the sum of all tree outputs."""

    def predict_node(node: Split | float) -> np.ndarray | float:
        if not isinstance(node, Split):
            return node
        return np.where(
            features[:, node.feature] <= node.limit,
            predict_node(node.low),
            predict_node(node.high),
        )

    return sum(map(predict_node, trees), np.zeros(len(features)))


def margin_sql(trees: Sequence[Split | float], features: str) -> str:
    """Build a SQL expression that sums the tree outputs for a feature array."""

    def to_sql(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        return f"IF({features}[{node.feature}] <= {node.limit!r}D, {to_sql(node.low)}, {to_sql(node.high)})"

    return f"aggregate(array({', '.join(map(to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out scores to log-odds (Platt, "Probabilistic Outputs", 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(coefs: np.ndarray) -> float:
        return np.logaddexp(0, design @ coefs).sum() - targets @ design @ coefs

    coefs = np.zeros(2)
    while True:
        probs = sigmoid(design @ coefs)
        step = np.linalg.lstsq(
            design.T * (probs * (1 - probs)) @ design, design.T @ (targets - probs)
        )[0]
        while log_loss(coefs + step) > log_loss(coefs):
            step /= 2
        if log_loss(coefs) - log_loss(coefs + step) < 1e-9:
            return float(coefs[0]), float(coefs[1])
        coefs += step
