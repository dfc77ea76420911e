"""Word shingle sets, MinHash signatures and batched exact set intersection."""

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import Ragged, concat_ranges, splitmix64

SIGNATURE_LENGTH = 256

_LOWERCASE_TABLE = np.array(
    [byte + 32 * (ord("A") <= byte <= ord("Z")) for byte in range(256)], np.uint8
)
_PERMUTATIONS = (splitmix64(np.arange(SIGNATURE_LENGTH)) >> 32 | 1).astype(np.uint32)
_SHINGLE_BATCH_SIZE = 512
_MAX_MATRIX_CELLS = 1 << 21


def compute_shingle_sets(texts: pa.Array, words_per_shingle: int) -> Ragged:
    """Return each text's distinct shingles as 64-bit hashes in ascending order.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``words_per_shingle``
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    words = _hash_words(Ragged.of_binary(texts))
    counts = np.where(
        words.lengths > 0, np.maximum(words.lengths - words_per_shingle + 1, 1), 0
    )
    shingle_starts = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(words_per_shingle):
        hashes = splitmix64(
            hashes
            + words.values.take(shingle_starts + offset, mode="clip")
            * (shingle_starts + offset < text_ends)
        )
    shingles = Ragged.of_lengths(hashes, counts)
    for row in shingles:
        row.sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[shingles.offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return Ragged(
        hashes.take(unique_indices), np.searchsorted(unique_indices, shingles.offsets)
    )


def compute_minhash_signatures(sets: Ragged) -> np.ndarray:
    """Return an 8-bit MinHash signature per set. The fraction of matching positions approximates Jaccard similarity."""
    min_hashes = np.full(
        (len(sets), SIGNATURE_LENGTH), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(
        min_hashes, Ragged((sets.values >> 32 | 1).astype(np.uint32), sets.offsets)
    ):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            np.minimum(
                row,
                (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None] * _PERMUTATIONS
                ).min(axis=0),
                out=row,
            )
    return (min_hashes * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)


def compute_intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets, as a product of incidence matrices."""
    _, shingle_ids = np.unique(
        np.concatenate((left.values, right.values)), return_inverse=True
    )
    ids_by_side = np.split(shingle_ids, [len(left.values)])
    is_shared = np.logical_and(
        *(np.bincount(ids, minlength=len(shingle_ids)) for ids in ids_by_side)
    )
    column_indices = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    entries = [
        (len(sets), sets.owners(), column_indices.take(ids))
        for sets, ids in zip((left, right), ids_by_side)
    ]

    num_shared = int(is_shared.sum())
    chunk_size = max(1, _MAX_MATRIX_CELLS // (len(left) + len(right)))
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_shared, chunk_size):
        left_matrix, right_matrix = (
            _build_incidence_matrix(*side, start, min(chunk_size, num_shared - start))
            for side in entries
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _build_incidence_matrix(
    height: int, rows: np.ndarray, columns: np.ndarray, start_column: int, width: int
) -> np.ndarray:
    in_range = (columns >= start_column) & (columns < start_column + width)
    matrix = np.zeros((height, width), np.float32)
    matrix[rows[in_range], columns[in_range] - start_column] = 1
    return matrix


def _hash_words(texts: Ragged) -> Ragged:
    """Hash each word by summing the hashes of its (position, lowercased byte) pairs."""
    in_word = (texts.values != ord(" ")) & (texts.values - np.uint8(9) > 4)
    prev_in_word = np.concatenate(([False], in_word))
    prev_in_word[texts.offsets] = False
    byte_indices = np.flatnonzero(in_word)
    word_starts = np.flatnonzero(~prev_in_word.take(byte_indices))
    positions = concat_ranges(
        np.zeros_like(word_starts), np.diff(word_starts, append=len(byte_indices))
    )
    hashes = np.add.reduceat(
        splitmix64(
            positions << 8 | _LOWERCASE_TABLE.take(texts.values.take(byte_indices))
        ),
        word_starts,
    )
    return Ragged(
        splitmix64(hashes),
        np.searchsorted(byte_indices.take(word_starts), texts.offsets),
    )
