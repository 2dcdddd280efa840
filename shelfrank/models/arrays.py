"""Conversions between Arrow list columns and NumPy arrays, for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def list_values(column: ListColumn) -> np.ndarray:
    """Flatten a list column into a single array."""
    return np.asarray(pc.list_flatten(column))


def list_lengths(column: ListColumn) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return np.asarray(pc.list_value_length(column).fill_null(0), dtype=np.int64)


def to_matrix(column: ListColumn, width: int) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return list_values(column).astype(np.float64).reshape(-1, width)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
