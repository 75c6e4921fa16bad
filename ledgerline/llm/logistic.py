"""A small regularised logistic regression, fitted on a bounded sample of labelled rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Logistic(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.centre) / self.scale
        return np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> Logistic:
    """Newton's method with an L2 penalty, which also keeps separable classes finite.

    Without rows, every row gets even odds; with one class only, odds near that class.
    """
    width = features.shape[1]
    if not len(features):
        return Logistic(np.zeros(width), np.ones(width), np.zeros(width + 1))
    centre, scale = features.mean(0), features.std(0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    x = np.column_stack([np.ones(len(features)), (features - centre) / scale])
    weights, penalty = np.zeros(width + 1), np.full(width + 1, ridge)
    penalty[0] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) + penalty * weights
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-7:
            break
    return Logistic(centre, scale, weights)
