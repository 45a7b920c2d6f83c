"""Logistic regression on a bounded table of features."""

from __future__ import annotations

import numpy as np


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights, the intercept last, by Newton's method with an L2 penalty.

    With one class or no rows the intercept alone gives the smoothed share of 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights = np.zeros(features.shape[1] + 1)
    weights[-1] = np.log(share / (1 - share))
    if not 0 < labels.sum() < len(labels):
        return weights
    x = np.column_stack([features, np.ones(len(labels))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-6)
    for _ in range(rounds):
        p = probability(features, weights)
        slope = x.T @ (labels - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 4 / max(np.abs(step).max(), 1e-12))
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
