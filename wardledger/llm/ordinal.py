"""Cumulative-link ordinal regression with a logit link (McCullagh, 1980) on binary features.

A row's score is the sum of its feature weights, and ``P(level > j) = sigmoid(score - thresholds[j])``. Weights are
shared across all levels, and the thresholds are increasing.
"""

import numpy as np

_NUM_ITERATIONS = 400
_INITIAL_LEARNING_RATE = 0.3


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(values / 2)) / 2


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    levels: np.ndarray,
    n_features: int,
    lasso: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with L1 penalty ``lasso`` on the standardised features.

    Row ``rows[i]`` has feature ``columns[i]``. ``levels`` are 0-based, and every level up to the maximum must occur.
    The optimiser is Adam with a proximal step. Threshold gaps are fitted in log space to keep the thresholds ordered.
    """
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    parameters = np.concatenate(
        [np.zeros(n_features), thresholds[:1], np.log(np.diff(thresholds))]
    )
    weights = parameters[:n_features]
    cuts = parameters[n_features:]

    feature_counts = np.bincount(columns, minlength=n_features)
    penalties = lasso * np.sqrt(feature_counts * (1 - feature_counts / len(levels)))

    mean, variance = np.zeros((2, len(parameters)))
    for step in range(1, _NUM_ITERATIONS + 1):
        gradient = _compute_gradient(rows, columns, levels, weights, cuts)
        mean += 0.1 * (gradient - mean)
        variance += 0.01 * (gradient**2 - variance)
        step_sizes = (
            _INITIAL_LEARNING_RATE
            * (1 - step / _NUM_ITERATIONS)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-3)
        )
        parameters -= step_sizes * mean / (1 - 0.9**step)
        shrinkage = penalties * step_sizes[:n_features]
        weights -= np.clip(weights, -shrinkage, shrinkage)
    return weights, _cuts_to_thresholds(cuts)


def _cuts_to_thresholds(cuts: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))


def _compute_gradient(
    rows: np.ndarray,
    columns: np.ndarray,
    levels: np.ndarray,
    weights: np.ndarray,
    cuts: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood with respect to ``weights``, then ``cuts``."""
    scores = np.bincount(rows, weights[columns], len(levels))
    bounds = np.concatenate([[-np.inf], _cuts_to_thresholds(cuts), [np.inf]])
    upper, lower = bounds[levels + 1], bounds[levels]
    cdf_upper = sigmoid(upper - scores)
    cdf_lower = sigmoid(lower - scores)
    gap_term = 1 / np.expm1(np.minimum(upper - lower, 100))

    grad_bounds = np.bincount(levels + 1, cdf_upper - 1 - gap_term, len(bounds))
    grad_bounds += np.bincount(levels, cdf_lower + gap_term, len(bounds))
    grad_cuts = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.concatenate(
        [[1], np.exp(cuts[1:])]
    )
    return np.concatenate(
        [
            np.bincount(columns, (1 - cdf_upper - cdf_lower)[rows], len(weights)),
            grad_cuts,
        ]
    )
