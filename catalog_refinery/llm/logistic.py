"""A small logistic regression for models that are fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, start: np.ndarray | None = None) -> np.ndarray:
    """Weights, the intercept last, by Newton's method.

    ``y`` may hold probabilities.  The penalty draws weights towards ``start`` (zero if not
    given) and leaves the intercept nearly free.
    """
    x = np.column_stack((x, np.ones(len(x))))
    aim = np.zeros(x.shape[1]) if start is None else np.append(start, 0.0)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3 * ridge

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - y * z).sum() + 0.5 * (penalty * (w - aim) ** 2).sum())

    weights, value = aim.copy(), loss(aim)
    while True:
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - y) + penalty * (weights - aim)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), gradient)
        size, after = 1.0, loss(weights - step)
        while after > value and size > 1e-9:
            size /= 2
            after = loss(weights - size * step)
        if not value - after > 1e-9 * (1 + abs(value)):
            return weights
        weights, value = weights - size * step, after


def decide(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log-odds of the rows."""
    return x @ weights[:-1] + weights[-1]
