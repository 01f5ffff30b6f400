"""Conversions between Spark array columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fillcurve.schema import FEATURES


def feature_array() -> Column:
    """Assemble the features into the array column ``x``, in ``FEATURES`` order."""
    return F.expr(f"array({', '.join(FEATURES)}) AS x")


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, copying only if it has multiple chunks."""
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def flat_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an array column into a one-dimensional NumPy array."""
    return to_contiguous_array(lists).flatten().to_numpy(zero_copy_only=False)


def to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a feature array column to a matrix of shape (n_rows, n_features)."""
    return flat_values(features).reshape(len(features), len(FEATURES))


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
