"""Linear classifiers on sparse rows, trained by follow-the-regularised-leader.

The learner keeps, for every weight, the sum of its gradients and of their squares, and
derives the weight from them with an L1 and an L2 penalty (elastic net); weights that do not
pay for the L1 penalty are exactly zero.
"""

from __future__ import annotations

import numpy as np


class FtrlClassifier:
    """Multinomial logistic regression over ``features`` hashed columns plus a bias."""

    def __init__(self, features: int, classes: int, rate: float = 0.5, l1: float = 0.01, l2: float = 0.001):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.gradients = np.zeros((features + 1, classes))
        self.squares = np.zeros((features + 1, classes))

    def weights(self, columns: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.gradients[columns], self.squares[columns]
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / ((1 + np.sqrt(n)) / self.rate + self.l2), 0.0)

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 2, seed: int = 0) -> FtrlClassifier:
        """``rows``: column numbers and values of each row, in which no column repeats."""
        order, bias = np.random.default_rng(seed), len(self.gradients) - 1
        for _ in range(epochs):
            for i in order.permutation(len(rows)).tolist():
                columns, values = np.append(rows[i][0], bias), np.append(rows[i][1], 1.0)
                w = self.weights(columns)
                error = softmax(values @ w)
                error[labels[i]] -= 1
                g = values[:, None] * error
                n = self.squares[columns]
                self.gradients[columns] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.rate * w
                self.squares[columns] = n + g * g
        return self


def scores(weights: np.ndarray, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Class scores (before the softmax) of every row."""
    out = np.empty((len(rows), weights.shape[1]))
    for i, (columns, values) in enumerate(rows):
        out[i] = values @ weights[columns] + weights[-1]
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_temperature(class_scores: np.ndarray, labels: np.ndarray) -> float:
    """Divisor of the scores under which held-out labels are likeliest."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    at = np.arange(len(labels))
    return float(grid[np.argmin([-np.log(softmax(class_scores / t)[at, labels] + 1e-12).mean() for t in grid])])
