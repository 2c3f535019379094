"""Logistic regression on a sparse matrix, either in memory or distributed as row blocks."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel

from tailback.llm.boosting import sigmoid

_StatisticFn = Callable[["SparseMatrix", np.ndarray], np.ndarray]

_MAX_STEPS = 150
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def with_column(self, values: np.ndarray) -> "SparseMatrix":
        n_rows, n_columns = self.shape
        rows = np.append(self.rows, np.arange(n_rows))
        columns = np.append(self.columns, np.full(n_rows, n_columns))
        return SparseMatrix(
            rows, columns, np.append(self.values, values), (n_rows, n_columns + 1)
        )

    def masked(self, row_mask: np.ndarray, column_mask: np.ndarray) -> "SparseMatrix":
        """Select the rows in ``row_mask`` and zero out the columns not in ``column_mask``."""
        entry_mask = row_mask[self.rows] & column_mask[self.columns]
        reindexed_rows = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        return SparseMatrix(
            reindexed_rows,
            self.columns[entry_mask],
            self.values[entry_mask],
            (int(row_mask.sum()), self.shape[1]),
        )


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, matrix: SparseMatrix, labels: np.ndarray, l2: float
    ) -> "LogisticModel":
        """Minimise the log loss plus an L2 penalty, which shrinks predictions towards the positive class rate."""
        return cls._fit(lambda statistic_fn: statistic_fn(matrix, labels), l2)

    @classmethod
    def fit_blocks(
        cls, blocks: RDD[tuple[SparseMatrix, np.ndarray]], l2: float
    ) -> "LogisticModel":
        """Fit the same model as ``fit`` on an RDD of (matrix, labels) blocks. Each step collects one gradient per task."""
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return cls._fit(
                lambda statistic_fn: blocks.map(
                    lambda block: statistic_fn(*block)
                ).sum(),
                l2,
            )
        finally:
            blocks.unpersist()

    @classmethod
    def _fit(
        cls, aggregate: Callable[[_StatisticFn], np.ndarray], l2: float
    ) -> "LogisticModel":
        sums = aggregate(_column_sums)
        n_rows, n_positive = sums[-2:]
        prior = float(np.log((n_positive + 0.5) / (n_rows - n_positive + 0.5)))
        # Rescale the features so that frequent and rare ones converge at a similar rate.
        scale = (sums[:-1] + 1) ** -0.25

        def loss_and_gradient(point: np.ndarray) -> tuple[float, np.ndarray]:
            weights = point * scale
            totals = aggregate(
                partial(_gradient_and_loss, weights=weights, prior=prior)
            )
            return (
                totals[-1] + 0.5 * l2 * np.sum(weights**2),
                (totals[:-1] + l2 * weights) * scale,
            )

        weights = _minimize(loss_and_gradient, np.zeros(len(scale))) * scale
        return cls(weights[:-1], prior + weights[-1])

    def predict(self, matrix: SparseMatrix) -> np.ndarray:
        return sigmoid(matrix.times(self.weights) + self.bias)


def _column_sums(matrix: SparseMatrix, labels: np.ndarray) -> np.ndarray:
    """Return the column sums, followed by the row count and the number of positive labels."""
    return np.append(
        matrix.transposed().times(np.ones(len(labels))), [len(labels), labels.sum()]
    )


def _gradient_and_loss(
    matrix: SparseMatrix, labels: np.ndarray, weights: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient with respect to ``weights`` (whose last element is the bias), followed by the log loss."""
    margins = matrix.times(weights[:-1]) + weights[-1] + prior
    errors = sigmoid(margins) - labels
    loss = np.sum(np.logaddexp(0, margins) - labels * margins)
    return np.append(matrix.transposed().times(errors), [errors.sum(), loss])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(point)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= _TOLERANCE * (1 + loss):
            break
        while (trial := objective(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ vector) / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        vector = vector * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (
            alpha - (gradient_delta @ vector) / (step @ gradient_delta)
        )
    return vector
