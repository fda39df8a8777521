"""Logistic regression on hashed features."""

from __future__ import annotations

import numpy as np


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of the values from each first to the next; empty ranges give 0."""
    total = np.append(0.0, np.cumsum(values, dtype=np.float64))
    return total[firsts[1:]] - total[firsts[:-1]]


class HashedScorer:
    """A linear scorer over ``2 ** bits`` hashed features.

    Rows are given as the concatenated feature numbers and values of all rows
    and the place of each row's first one (and their count).
    """

    def __init__(self, bits: int):
        self.weights, self.bias = np.zeros(1 << bits), 0.0

    def fit(self, features: np.ndarray, values: np.ndarray, firsts: np.ndarray, target: np.ndarray, *, penalty: float = 1e-4, steps: int = 150) -> HashedScorer:
        """Fits to targets from 0 to 1 by accelerated gradient descent.
        Without rows the scorer gives 0.5."""
        n = len(firsts) - 1
        if not n:
            return self
        row = np.repeat(np.arange(n), np.diff(firsts))
        # The largest squared length of a row bounds the curvature.
        rate = 4 / (1 + _sums(values**2, firsts).max())
        point, bias, before, before_bias = self.weights.copy(), 0.0, self.weights, 0.0
        for step in range(1, steps + 1):
            error = 1 / (1 + np.exp(-(_sums(point[features] * values, firsts) + bias))) - target
            slope = np.bincount(features, weights=error[row] * values, minlength=len(point)) / n + penalty * point
            new, new_bias = point - rate * slope, bias - rate * error.mean()
            pace = (step - 1) / (step + 2)
            point, bias = new + pace * (new - before), new_bias + pace * (new_bias - before_bias)
            before, before_bias = new, new_bias
        self.weights, self.bias = before, before_bias
        return self

    def score(self, features: np.ndarray, values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The probability of 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(_sums(self.weights[features] * values, firsts) + self.bias, -500, 500)))
