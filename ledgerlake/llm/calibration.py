"""Turning scores into probabilities."""

from __future__ import annotations

import numpy as np


def fit_curve(x: np.ndarray, positive: np.ndarray, negative: np.ndarray, start: tuple[float, float]) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on one variable, by Newton's method.

    ``positive`` and ``negative`` count the cases at each value of ``x``.  A weak pull
    towards ``start`` keeps the curve finite and rising where cases are few or perfectly separated.
    """
    n, origin = positive + negative, np.array(start)
    x = np.stack([np.ones_like(x), x])

    def loss(beta: np.ndarray) -> float:
        z = beta @ x
        return float((n * np.logaddexp(0, z) - positive * z).sum() + 0.05 * ((beta - origin) ** 2).sum())

    beta = origin.copy()
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
        slope = x @ (positive - n * p) - 0.1 * (beta - origin)
        step = np.linalg.solve((x * n * p * (1 - p)) @ x.T + 0.1 * np.eye(2), slope)
        while np.abs(step).max() > 1e-8 and loss(beta + step) > loss(beta):
            step /= 2
        beta = beta + step
        if np.abs(step).max() <= 1e-8:
            break
    return float(beta[0]), float(max(beta[1], 1e-3))
