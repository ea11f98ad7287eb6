"""Logistic regression on a bounded, driver-side sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights, the intercept last, by full-batch gradient steps with adaptive rates; classes weigh alike."""
    rows = np.column_stack([rows, np.ones(len(rows))]).astype(np.float32)
    weights, first, second = (np.zeros(rows.shape[1]) for _ in range(3))
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6) if len(labels) else 0.5
    importance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / max(len(labels), 1)
    for step in range(1, steps + 1):
        error = importance * (sigmoid(rows @ weights.astype(np.float32)) - labels)
        gradient = error.astype(np.float32) @ rows + penalty * np.append(weights[:-1], 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights


def apply_logistic(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return sigmoid(rows @ weights[:-1].astype(rows.dtype) + weights[-1])
