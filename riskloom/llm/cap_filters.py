"""Locality-sensitive filtering with spherical caps built from random product codes.

A filter is a direction, and a unit vector passes it if their inner product is at least ``height``. Similar vectors
tend to pass the same filters. A product code splits a randomly rotated space into blocks, each with a small set of
codewords; every combination of one codeword per block defines a filter. The filters that a vector passes can
therefore be enumerated block by block, without scanning the far larger set of filters that it does not pass.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from riskloom.llm.arrays import Ragged
from riskloom.llm.vectors import l2_normalize

TARGET_ROWS_PER_FILTER = 64
FILTERS_PER_CODE = 2
MAX_CODES = 500

_MAX_CAP_FRACTION = 1 / 32
_MAX_WORDS_PER_BLOCK = 256
_MIN_BLOCK_DIMENSION = 8
_TRIAL_PAIRS = 4_000


@dataclass(frozen=True)
class CapFilters:
    """A set of spherical-cap filters.

    ``words[code, block, word]`` is a codeword in that block's subspace. A filter's codewords sum to a unit vector.
    """

    words: np.ndarray
    height: float

    @classmethod
    def for_recall(
        cls,
        num_rows: int,
        dimension: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> Self:
        """Build enough independent codes for two vectors with cosine similarity ``threshold`` to share a filter with
        probability ``recall``. Each cap holds about ``TARGET_ROWS_PER_FILTER`` of ``num_rows`` random vectors.

        The codes are randomly rotated, so a Monte Carlo estimate of that probability on random pairs holds for any data.
        """
        cap_fraction = min(TARGET_ROWS_PER_FILTER / max(num_rows, 1), _MAX_CAP_FRACTION)
        num_blocks = max(
            2,
            math.ceil(math.log(FILTERS_PER_CODE / cap_fraction, _MAX_WORDS_PER_BLOCK)),
        )
        words_per_block = math.ceil(
            (FILTERS_PER_CODE / cap_fraction) ** (1 / num_blocks)
        )
        dimension = num_blocks * max(
            math.ceil(dimension / num_blocks), _MIN_BLOCK_DIMENSION
        )
        height = _compute_cap_threshold(cap_fraction, dimension)
        rng = np.random.default_rng(seed)

        codes, miss_probability = [], 1.0
        while miss_probability > 1 - recall:
            if len(codes) == MAX_CODES:
                raise ValueError(
                    f"{MAX_CODES} codes don't reach a recall of {recall} at cosine {threshold}"
                )
            codes.append(
                _generate_random_code(rng, num_blocks, words_per_block, dimension)
            )
            miss_probability *= 1 - cls(codes[-1][None], height)._share_meeting(
                rng, threshold
            )
        return cls(np.stack(codes), height)

    @property
    def dimension(self) -> int:
        """The length to which vectors are padded."""
        return self.words.shape[-1]

    def passed(self, unit_vectors: np.ndarray) -> Ragged:
        """Return the IDs of all filters that each vector passes, in ascending order, using list decoding.

        A partial combination of codewords is pruned unless the best scores of the remaining blocks would bring its
        total up to ``height``.
        """
        matched_rows, matched_filter_ids = [], []
        for code_index, code in enumerate(self.words):
            scores = unit_vectors @ code.transpose(0, 2, 1)
            max_scores = scores.max(axis=2)
            rows = np.arange(len(unit_vectors))
            partial_sums = np.zeros(len(unit_vectors))
            filter_ids = np.full(len(unit_vectors), code_index)
            for block, block_scores in enumerate(scores):
                candidate_sums = partial_sums[:, None] + block_scores[rows]
                prefix_indices, word_indices = np.nonzero(
                    candidate_sums
                    >= self.height - max_scores[block + 1 :].sum(axis=0)[rows, None]
                )
                rows = rows[prefix_indices]
                partial_sums = candidate_sums[prefix_indices, word_indices]
                filter_ids = filter_ids[prefix_indices] * code.shape[1] + word_indices
            matched_rows.append(rows)
            matched_filter_ids.append(filter_ids)
        rows = np.concatenate(matched_rows)
        filter_ids = np.concatenate(matched_filter_ids)[np.argsort(rows, kind="stable")]
        return Ragged.of_lengths(
            filter_ids, np.bincount(rows, minlength=len(unit_vectors))
        )

    def _share_meeting(self, rng: np.random.Generator, cosine: float) -> float:
        base, orthogonal = (
            l2_normalize(sample)
            for sample in rng.standard_normal((2, _TRIAL_PAIRS, self.dimension))
        )
        orthogonal = l2_normalize(
            orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
        )
        passed_filters = (
            self.passed(vectors)
            for vectors in (base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal)
        )
        collisions = np.intersect1d(
            *(
                filters.values * _TRIAL_PAIRS + filters.owners()
                for filters in passed_filters
            )
        )
        return len(np.unique(collisions % _TRIAL_PAIRS)) / _TRIAL_PAIRS


def _generate_random_code(
    rng: np.random.Generator, num_blocks: int, words_per_block: int, dimension: int
) -> np.ndarray:
    rotation, _ = np.linalg.qr(rng.standard_normal((dimension, dimension)))
    codewords = rng.standard_normal(
        (num_blocks, words_per_block, dimension // num_blocks)
    )
    codewords /= np.linalg.norm(codewords, axis=2, keepdims=True) * math.sqrt(
        num_blocks
    )
    return codewords @ rotation.reshape(num_blocks, -1, dimension)


def _compute_cap_threshold(cap_fraction: float, dimension: int) -> float:
    """Return the inner-product threshold at which a spherical cap covers ``cap_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_mass = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_mass, cap_fraction * cumulative_mass[-1])]
    )
