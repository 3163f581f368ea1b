"""Multinomial logistic regression on sparse rows: FTRL-Proximal updates and temperature scaling."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TEMPERATURE_RANGE = (0.01, 100.0)
_BISECTIONS = 40


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    n_rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute a logit for each row and class. ``weights`` has one row per class."""
        products = (
            self.value * class_weights[self.column] for class_weights in weights
        )
        return np.stack(
            [np.bincount(self.row, p, self.n_rows) for p in products], axis=1
        )

    def between(self, start: int, end: int) -> "SparseRows":
        """Return the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        entries = slice(*np.searchsorted(self.row, [start, end]))
        row = self.row[entries]
        column = self.column[entries]
        value = self.value[entries]
        return SparseRows(min(end, self.n_rows) - start, row - start, column, value)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader with an elastic net penalty (McMahan et al., 2013).

    The state stacks two arrays shaped like the weights: the adjusted gradient sums and the sums
    of squared gradients. A weight is exactly zero while its absolute adjusted sum is at most ``l1``.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01
    batch_rows: int = 16

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized loss accumulated so far."""
        grad_sums, sq_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, rows: SparseRows, labels: np.ndarray) -> None:
        """Update ``state`` in place, only for the feature columns present in ``rows``."""
        for start in range(0, rows.n_rows, self.batch_rows):
            batch = rows.between(start, start + self.batch_rows)
            active_cols, column = np.unique(batch.column, return_inverse=True)
            weights = self.weights(state[:, :, active_cols])
            sq_sums = state[1][:, active_cols]
            errors = softmax(batch._replace(column=column).times(weights))
            errors[np.arange(batch.n_rows), labels[start : start + batch.n_rows]] -= 1
            gradient = np.stack(
                [np.bincount(column, batch.value * e[batch.row]) for e in errors.T]
            )
            sigma = (np.sqrt(sq_sums + gradient**2) - np.sqrt(sq_sums)) / self.alpha
            state[:, :, active_cols] += np.stack(
                [gradient - sigma * weights, gradient**2]
            )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out logits, or 1 if there are none.

    As in Platt scaling, the targets are smoothed to allow for one unseen error. Otherwise a
    perfectly classified sample would drive the temperature to zero.
    """
    n_rows, n_classes = logits.shape
    if not n_rows:
        return 1.0
    smoothing = 1 / (n_rows + 2)
    targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes
    low, high = _TEMPERATURE_RANGE
    for _ in range(_BISECTIONS):
        middle = (low * high) ** 0.5
        overconfident = ((softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if overconfident else (low, middle)
    return middle
