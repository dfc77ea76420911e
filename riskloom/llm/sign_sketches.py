"""128-bit sign sketches (SimHash), where each bit records which side of a random hyperplane a vector lies on.

A hyperplane separates two vectors with probability ``angle / pi``, so the Hamming distance between their sketches
follows a binomial distribution, regardless of the data and its dimension.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

SKETCH_BITS = 128


@dataclass(frozen=True)
class SignSketches:
    """Random hyperplanes and a Hamming distance threshold for comparing vectors.

    Each column of ``planes`` is a normal vector. Two sketches match if they differ in at most ``max_distance`` bits.
    """

    planes: np.ndarray
    max_distance: int

    @classmethod
    def for_recall(
        cls, dimension: int, threshold: float, recall: float, seed: int = 1
    ) -> Self:
        """Configure sketches so that two vectors with cosine similarity ``threshold`` match with probability ``recall``."""
        mismatch_prob = math.acos(threshold) / math.pi
        distance_pmf = [
            math.comb(SKETCH_BITS, bits)
            * mismatch_prob**bits
            * (1 - mismatch_prob) ** (SKETCH_BITS - bits)
            for bits in range(SKETCH_BITS + 1)
        ]
        planes = np.random.default_rng(seed).standard_normal((dimension, SKETCH_BITS))
        return cls(planes, int(np.searchsorted(np.cumsum(distance_pmf), recall)))

    def of(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's sketch as two 64-bit integers, in an array of shape ``(2, n_rows)``."""
        return np.packbits(matrix @ self.planes > 0, axis=1).view(np.int64).T

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the pairs of ``left`` and ``right`` sketches within ``max_distance`` bits."""
        low_distance, high_distance = np.bitwise_count(
            (left[:, :, None] ^ right[:, None]).view(np.uint64)
        )
        return low_distance + high_distance <= self.max_distance
