"""Moving between Arrow list columns and NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """One row per vector, cut or padded to ``width``. Null and absent entries become NaN."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    longest = max(int(lengths.max(initial=0)), width or 0)
    if (lengths == longest).all():
        return values.reshape(len(lengths), longest)[:, :width]
    matrix = np.full((len(lengths), longest), np.nan)
    matrix[np.arange(longest) < lengths[:, None]] = values
    return matrix[:, :width]


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """One vector per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
