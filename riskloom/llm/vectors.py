"""Embedding vectors as tasks see them, and their cosines in double precision."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit, size

from riskloom.llm.arrays import concat_ranges

# Cosines from a matrix product differ from those of ``cosines`` by far less than this.
ROUNDING_TOLERANCE = 1e-12

_COMPONENTS_PER_BATCH = 1 << 19


def is_valid_vector(column: str = "embedding") -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = forall(column, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        finite & exists(column, lambda component: component != 0), lit(False)
    )


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """The number of rows, and the length of the longest ``embedding`` but at least 1."""
    count, dimension = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, dimension or 1


def to_matrix(column: pa.ListArray, dimension: int) -> np.ndarray:
    """A row of doubles per vector, padded with zeros. Each is scaled by a power of two, which keeps its squares
    from overflowing and changes no cosine by even a bit."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy().astype(np.float64)
    if len(values) == len(column) * dimension:
        matrix = values.reshape(len(column), dimension)
    else:
        matrix = np.zeros((len(column), dimension))
        matrix.ravel()[
            concat_ranges(np.arange(len(column)) * dimension, lengths)
        ] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosine_similarities(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """The cosines of ``left[rows]`` and ``right[columns]``. Unlike a matrix product, the sums run in one fixed
    order, so a pair has the same cosine in every task and equal vectors tie exactly."""
    left_norms, right_norms = (
        np.sqrt(_row_sums(side * side)) for side in (left, right)
    )
    step = max(1, _COMPONENTS_PER_BATCH // left.shape[1])
    dots = [
        _row_sums(left[rows[at : at + step]] * right[columns[at : at + step]])
        for at in range(0, len(rows), step)
    ]
    return np.concatenate([np.empty(0), *dots]) / (
        left_norms[rows] * right_norms[columns]
    )


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return np.cumsum(matrix, axis=1)[:, -1].copy()
