"""Cross-polytope LSH: each unit vector is randomly rotated and hashed to its nearest signed axis."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

TABLES = 8
BUCKET_ROWS = 256

# Three rounds of random sign flips and Hadamard transforms approximate a random rotation, except in very low dimensions.
_ROUNDS = 3
_MIN_DIMENSION = 16


@dataclass(frozen=True)
class CrossPolytopeTables:
    """A set of cross-polytope LSH tables.

    ``signs[table, hash, round]`` holds the sign flips applied before a Hadamard transform. A bucket ID combines all
    the hashes of one table.
    """

    signs: np.ndarray

    @classmethod
    def for_rows(
        cls, rows: int, dimension: int, tables: int = TABLES, seed: int = 0
    ) -> Self:
        """Build tables with the number of hashes that brings the average bucket size closest to ``BUCKET_ROWS``."""
        padded_dimension = max(_MIN_DIMENSION, 1 << (dimension - 1).bit_length())
        num_hashes = max(
            1, round(math.log(max(rows, 1) / BUCKET_ROWS, 2 * padded_dimension))
        )
        return cls(
            np.random.default_rng(seed).choice(
                [-1.0, 1.0], (tables, num_hashes, _ROUNDS, padded_dimension)
            )
        )

    @property
    def dimension(self) -> int:
        """The length to which vectors are padded, always a power of two."""
        return self.signs.shape[-1]

    @property
    def buckets_per_table(self) -> int:
        """The number of buckets in each table. Using this many probes makes the search exhaustive."""
        return (2 * self.dimension) ** self.signs.shape[1]

    def buckets(self, unit_vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the IDs of the buckets most likely to contain each vector's neighbours (multi-probe LSH).

        The result is indexed by ``[vector, table, probe]``, and the first probe is the vector's own bucket. The cost
        of an axis is the squared gap between its score and that of the nearest axis. The probes are the combinations
        with the lowest total cost across a table's hashes. Bucket IDs are unique across tables.
        """
        table_buckets = []
        for table_index, table_signs in enumerate(self.signs):
            bucket_ids = np.full((len(unit_vectors), 1), table_index)
            costs = np.zeros((len(unit_vectors), 1))
            for round_signs in table_signs:
                rotated = rotate(unit_vectors, round_signs)
                axis_scores = np.hstack((rotated, -rotated))
                axes, gaps = _smallest_k(
                    axis_scores.max(axis=1, keepdims=True) - axis_scores, num_probes
                )
                best_indices, costs = _smallest_k(
                    (costs[:, :, None] + gaps[:, None] ** 2).reshape(
                        len(unit_vectors), -1
                    ),
                    num_probes,
                )
                candidate_ids = (
                    bucket_ids[:, :, None] * 2 * self.dimension + axes[:, None]
                ).reshape(len(unit_vectors), -1)
                bucket_ids = np.take_along_axis(candidate_ids, best_indices, axis=1)
            table_buckets.append(bucket_ids)
        return np.stack(table_buckets, axis=1)


def rotate(matrix: np.ndarray, round_signs: np.ndarray) -> np.ndarray:
    """Apply a sign flip and a fast Hadamard transform for each round, in ``O(d log d)`` time per row."""
    dimension = matrix.shape[1]
    transposed = matrix.T.copy()
    for signs in round_signs:
        transposed *= signs[:, None] / math.sqrt(dimension)
        for level in range(dimension.bit_length() - 1):
            halves = transposed.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return transposed.T


def _smallest_k(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of the ``k`` smallest entries in each row, sorted by ascending value."""
    indices = (
        costs.argmin(axis=1)[:, None]
        if k == 1
        else np.argsort(costs, axis=1, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(costs, indices, axis=1)
