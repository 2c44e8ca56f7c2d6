"""Conversions between Arrow vector columns and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doublebill.llm.arrays import group_indices_by_key


def lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = float
) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().astype(dtype).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def batch_by_length(lists: pa.Array, max_rows: int) -> Iterator[tuple[int, np.ndarray]]:
    """Group rows by list length and yield ``(length, row_indices)`` in batches of at most ``max_rows``."""
    for length, row_indices in group_indices_by_key(
        pc.list_value_length(lists).to_numpy()
    ):
        for start in range(0, len(row_indices), max_rows):
            yield length, row_indices[start : start + max_rows]
