"""Gradient-boosted trees (Friedman, 2001), fitted on a bounded sample and evaluated as a Spark expression."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr, get

from wardledger.llm.ordinal import sigmoid

_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.5


class Split(NamedTuple):
    """A tree node that routes to ``low`` if the feature is at most ``bound``, else to ``high``. Leaves are floats."""

    feature: int
    bound: int
    low: "Split | float"
    high: "Split | float"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> list[Split | float]:
    """Fit trees whose leaf values sum to the log-odds of the label. Features must be small non-negative integers."""
    ensemble, margins = [], np.zeros(len(labels))
    for _ in range(trees):
        probs = sigmoid(margins)
        ensemble.append(
            _build_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        margins += predict_margins(ensemble[-1:], features)
    return ensemble


def predict_margins(trees: list[Split | float], features: np.ndarray) -> np.ndarray:
    """Return the raw margin for each feature row: the sum of its leaf values across all trees."""

    def predict_node(node: Split | float) -> np.ndarray | float:
        if isinstance(node, Split):
            return np.where(
                features[:, node.feature] <= node.bound,
                predict_node(node.low),
                predict_node(node.high),
            )
        return node

    return sum(map(predict_node, trees), np.zeros(len(features)))


def margin_expression(trees: list[Split | float], features: Column) -> Column:
    """Build the Spark expression equivalent of ``predict_margins`` for an array column of features."""

    def to_sql(node: Split | float) -> str:
        if isinstance(node, Split):
            return f"if(features[{node.feature}] <= {node.bound}, {to_sql(node.low)}, {to_sql(node.high)})"
        return f"{node!r}D"

    # Passing the trees as one SQL string takes a single JVM call instead of thousands.
    margin_fn = expr(
        f"features -> aggregate(array({', '.join(map(to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"
    )
    return get(call_function("transform", array(features), margin_fn), 0)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate ``sigmoid(slope * margin + intercept)`` (Platt, 1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _build_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    def score(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return residual**2 / (hessian + _L2_REGULARIZATION)

    residual = residuals.sum()
    hessian = hessians.sum()
    best_gain, best_split = _MIN_GAIN, None
    for feature, values in enumerate(features.T if depth else ()):
        left_residual, left_hessian = (
            np.cumsum(np.bincount(values, stat, minlength=1))
            for stat in (residuals, hessians)
        )
        gains = (
            score(left_residual, left_hessian)
            + score(residual - left_residual, hessian - left_hessian)
            - score(residual, hessian)
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(learning_rate * residual / (hessian + _L2_REGULARIZATION))
    left_mask = features[:, best_split[0]] <= best_split[1]
    children = (
        _build_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (left_mask, ~left_mask)
    )
    return Split(*best_split, *children)
