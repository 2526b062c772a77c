"""Helpers for fixed-length vectors, stored as Spark arrays and converted to NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr


def aggregate_elementwise(agg_func: str, column: str, dim: int) -> Column:
    """Apply a SQL aggregate such as ``sum`` or ``avg`` element-wise to vectors. Supports partial aggregation."""
    return expr(f"array({', '.join(f'{agg_func}({column}[{i}])' for i in range(dim))})")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of vectors to a matrix with one row per vector. The input must not be empty."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
