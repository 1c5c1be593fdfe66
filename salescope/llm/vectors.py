"""Columns of embeddings as NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector length, the rows that have it and their values as double precision.

    Leaves out nulls, empty vectors and vectors with a null, infinite or NaN component.
    """
    sizes = np.array([-1 if n is None else n for n in column.value_lengths().to_pylist()], dtype=np.int64)
    flat = column.flatten().cast(pa.float64())
    values = flat.to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.maximum(sizes, 0))
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        matrix = values[(ends[rows] - size)[:, None] + np.arange(size)]
        fine = np.isfinite(matrix).all(axis=1)
        if fine.any():
            yield rows[fine], matrix[fine]
