"""Logistic regression on the sparse features of a bounded sample."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 30
_GRADIENT_STEPS = 50
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def only(self, mask: np.ndarray) -> "SparseMatrix":
        """Return a matrix of the same shape with only the entries selected by ``mask``."""
        filtered = (array[mask] for array in (self.rows, self.columns, self.values))
        return SparseMatrix(self.shape, *filtered)


def _single_threaded_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` for a vector ``right`` on a single thread.

    BLAS would use one thread per core, and those would busy-wait between these small products.
    """
    return np.einsum("...i,i", left, right)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose weights cover the sparse features first, then the dense ones."""

    weights: np.ndarray

    def margins(self, sparse: SparseMatrix, dense: np.ndarray) -> np.ndarray:
        return sparse.times(self.weights) + _single_threaded_dot(
            dense, self.weights[sparse.shape[1] :]
        )

    def probabilities(self, sparse: SparseMatrix, dense: np.ndarray) -> np.ndarray:
        return sigmoid(self.margins(sparse, dense))

    @classmethod
    def fit(
        cls,
        sparse: SparseMatrix,
        dense: np.ndarray,
        labels: np.ndarray,
        train_mask: np.ndarray,
        prior_stds: np.ndarray,
    ) -> "LinearModel":
        """Fit MAP weights on the rows in ``train_mask`` using a truncated Newton method.

        Each weight has a zero-mean Gaussian prior with the standard deviation in ``prior_stds``.
        """

        def forward(scaled_weights: np.ndarray) -> np.ndarray:
            return cls(prior_stds * scaled_weights).margins(sparse, dense)

        def backward(row_gradients: np.ndarray) -> np.ndarray:
            row_gradients = row_gradients * train_mask
            return prior_stds * np.append(
                sparse.transposed_times(row_gradients),
                _single_threaded_dot(dense.T, row_gradients),
            )

        def loss(scaled_weights: np.ndarray) -> float:
            margins = forward(scaled_weights)
            losses = np.logaddexp(0, margins) - labels * margins
            return (
                _single_threaded_dot(train_mask, losses)
                + _single_threaded_dot(scaled_weights, scaled_weights) / 2
            )

        scaled_weights = np.zeros(len(prior_stds))
        for _ in range(_NEWTON_STEPS):
            predicted = sigmoid(forward(scaled_weights))
            curvature = predicted * (1 - predicted)
            gradient = backward(predicted - labels) + scaled_weights
            step = _solve_conjugate_gradient(
                lambda vector: backward(curvature * forward(vector)) + vector, gradient
            )
            if _single_threaded_dot(gradient, step) < _TOLERANCE:
                break
            current_loss = loss(scaled_weights)
            while loss(scaled_weights - step) > current_loss:
                step /= 2
            scaled_weights -= step
        return cls(prior_stds * scaled_weights)


def _solve_conjugate_gradient(matvec, rhs: np.ndarray) -> np.ndarray:
    """Approximately solve a positive definite system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_GRADIENT_STEPS):
        if (
            residual_norm_sq := _single_threaded_dot(residual, residual)
        ) <= _TOLERANCE * _single_threaded_dot(rhs, rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / _single_threaded_dot(direction, product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual
            + _single_threaded_dot(residual, residual) / residual_norm_sq * direction
        )
    return solution
