"""Convert between Arrow list columns and NumPy matrices on executors without creating per-row objects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Two-point Gauss-Legendre nodes: averaging a cubic at these points gives its exact mean over [0, 1].
QUADRATURE_NODES = (0.5 - 12**-0.5, 0.5 + 12**-0.5)


def to_matrix(list_array: pa.Array, num_columns: int) -> np.ndarray:
    """Convert a column of equal-length ``array<double>`` values to a matrix with one row per array."""
    return list_array.flatten().to_numpy().reshape(-1, num_columns)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column of ``array<double>`` values."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, using the tanh form to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def sigmoid_derivative(log_odds: np.ndarray) -> np.ndarray:
    """Return the derivative of the sigmoid with respect to the log-odds."""
    return 0.25 - 0.25 * np.tanh(0.5 * log_odds) ** 2


def row_blocks(matrix: np.ndarray, block_size: int) -> list[slice]:
    """Return slices that cover the matrix in blocks of at most ``block_size`` rows. An empty matrix gets one slice."""
    return [
        slice(start, start + block_size)
        for start in range(0, max(len(matrix), 1), block_size)
    ]
