"""L2-regularised logistic regression on sparse features, fitted with Newton's method."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

_MAX_STEPS = 200
_TOLERANCE = 1e-6

# Small enough for the arrays derived from a block to fit in the CPU cache.
_BLOCK_CELLS = 2**16


class _SparseBinaryMatrix(NamedTuple):
    """A sparse binary matrix stored as blocks of (row indices, nonzero counts, column indices)."""

    blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    height: int
    width: int

    @classmethod
    def of(
        cls, rows: Iterable[tuple[int, np.ndarray]], height: int, width: int
    ) -> _SparseBinaryMatrix:
        """Build a matrix from (row index, nonzero column indices) pairs."""
        nonempty = {row_id: columns for row_id, columns in rows if len(columns)}
        row_ids = np.array(list(nonempty))
        sizes = np.array([len(cols) for cols in nonempty.values()])
        splits = np.flatnonzero(np.diff(np.cumsum(sizes) // _BLOCK_CELLS)) + 1
        chunks = (
            zip(np.split(row_ids, splits), np.split(sizes, splits)) if nonempty else []
        )
        blocks = [
            (ids, nnz, np.concatenate([nonempty.pop(i) for i in ids]))
            for ids, nnz in chunks
        ]
        return cls(blocks, height, width)

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.height)
        for rows, sizes, columns in self.blocks:
            sums[rows] = np.add.reduceat(
                column_weights.take(columns), np.cumsum(sizes) - sizes
            )
        return sums

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.width)
        for rows, sizes, columns in self.blocks:
            np.add.at(sums, columns, np.repeat(row_weights[rows], sizes))
        return sums


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    positive_weight: float = 1.0,
    sample_weights: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit the model and return its weights and intercept.

    Features are `scales[column]` at the given (row, column) coordinates and 0 elsewhere. The labels
    must include both classes. Each row's loss is scaled by its sample weight, times
    `positive_weight` if its label is true. Results are bitwise reproducible for the same input.
    """
    row_ends = np.cumsum(np.bincount(rows))
    columns_by_row = np.split(columns[np.argsort(rows, kind="stable")], row_ends)
    matrix = _SparseBinaryMatrix.of(enumerate(columns_by_row), len(labels), len(scales))
    loss_weights = np.where(labels, positive_weight, 1.0) * sample_weights
    return _minimise_loss(
        lambda func: func(matrix), scales, labels, loss_weights, penalty
    )


def fit_logistic_on_spark(
    examples_df: DataFrame,
    scales: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    positive_weight: float = 1.0,
    sample_weights: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit like `fit_logistic`, keeping features on the executors and collecting only partial sums.

    `examples_df` has one record per `row` index, with its `columns` encoded as int32 bytes.
    """

    def build_matrix(rows: Iterable[tuple[int, bytes]]) -> list[_SparseBinaryMatrix]:
        decoded = ((row, np.frombuffer(columns, np.int32)) for row, columns in rows)
        return [_SparseBinaryMatrix.of(decoded, len(labels), len(scales))]

    loss_weights = np.where(labels, positive_weight, 1.0) * sample_weights
    matrices_rdd = examples_df.select("row", "columns").rdd.mapPartitions(build_matrix)
    matrices_rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def sum_partitions(func: Callable[[_SparseBinaryMatrix], np.ndarray]) -> np.ndarray:
        return sum(matrices_rdd.map(func).collect())

    try:
        return _minimise_loss(sum_partitions, scales, labels, loss_weights, penalty)
    finally:
        matrices_rdd.unpersist()


def _minimise_loss(
    sum_partitions: Callable[[Callable[[_SparseBinaryMatrix], np.ndarray]], np.ndarray],
    scales: np.ndarray,
    labels: np.ndarray,
    loss_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Run Newton-CG. `sum_partitions` sums a function over disjoint row partitions of the matrix."""
    penalties = np.append(np.full(len(scales), penalty), 0)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        scaled = weights[:-1] * scales
        return sum_partitions(lambda matrix: matrix.row_sums(scaled)) + weights[-1]

    def multiply_transpose(vector: np.ndarray) -> np.ndarray:
        return np.append(
            sum_partitions(lambda matrix: matrix.column_sums(vector)) * scales,
            vector.sum(),
        )

    def multiply_hessian(direction: np.ndarray) -> np.ndarray:
        scaled = direction[:-1] * scales
        intercept = direction[-1]

        def compute_partial_product(matrix: _SparseBinaryMatrix) -> np.ndarray:
            weighted = variances * matrix.row_sums(scaled)
            return np.append(
                matrix.column_sums(weighted + variances * intercept), weighted.sum()
            )

        sums = sum_partitions(compute_partial_product)
        unpenalised = np.append(
            sums[:-1] * scales, sums[-1] + variances.sum() * intercept
        )
        return unpenalised + penalties * direction

    def compute_loss(weights: np.ndarray, margins: np.ndarray) -> float:
        signed_margins = np.where(labels, -1, 1) * margins
        return (
            loss_weights @ np.logaddexp(0, signed_margins) + penalties @ weights**2 / 2
        )

    weights, margins = np.zeros(len(scales) + 1), np.zeros(len(labels))
    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(margins)
        gradient = (
            multiply_transpose(loss_weights * (probabilities - labels))
            + penalties * weights
        )
        variances = loss_weights * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(multiply_hessian, gradient)
        current_loss = compute_loss(weights, margins)
        if gradient @ step <= _TOLERANCE * current_loss:
            return weights[:-1], float(weights[-1])
        while (
            compute_loss(weights - step, margins := compute_margins(weights - step))
            > current_loss
        ):
            step /= 2
        weights -= step
    raise ArithmeticError(
        f"The logistic regression did not converge in {_MAX_STEPS} steps"
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` by conjugate gradients, stopping at a relative residual of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    for _ in rhs:
        squared_norm = residual @ residual
        if squared_norm <= 0.01 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution
