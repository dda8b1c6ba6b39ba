"""Ridge logistic regression for samples and summaries that fit in memory."""

from __future__ import annotations

import numpy as np


def logistic(row: np.ndarray, column: np.ndarray, value: np.ndarray, y: np.ndarray, w: np.ndarray,
             width: int, ridge: float = 0.05) -> np.ndarray:
    """Weights of a ridge logistic regression on a sparse matrix, by Newton steps; the last is the constant."""
    n = len(y)
    row = np.concatenate([row, np.arange(n)]).astype(np.int32)
    column = np.concatenate([column, np.full(n, width)]).astype(np.int32)
    value = np.concatenate([value, np.ones(n)])
    times = lambda b: np.bincount(row, value * b[column], minlength=n)
    back = lambda r: np.bincount(column, value * r[row], minlength=width + 1)
    penalty = np.full(width + 1, ridge)
    penalty[-1] = 1e-3
    b = np.zeros(width + 1)
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(times(b), -30, 30)))
        gradient, curve = back(w * (p - y)) + penalty * b, w * p * (1 - p) + 1e-6
        step, rest = np.zeros_like(b), gradient.copy()
        towards, size = rest.copy(), rest @ rest
        for _ in range(15):
            if size < 1e-6:
                break
            bent = back(curve * times(towards)) + penalty * towards
            far = size / (towards @ bent)
            step += far * towards
            rest -= far * bent
            size, old = rest @ rest, size
            towards = rest + size / old * towards
        b -= step
        if np.abs(step).max() < 1e-3:
            break
    return b
