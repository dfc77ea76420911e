"""Depth-limited suffix arrays over a shard of bytes, and a sorted index for merging strings across shards."""

import numpy as np

from riskloom.llm.arrays import Ragged, sliding_uint64, concat_ranges, find_runs

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1

_INITIAL_DEPTH = 5
_LANE_BYTES = 9


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes and then by position.

    Uses Larsson-Sadakane prefix doubling. Suffixes with the same prefix form a group, ranked by its position in the
    array. Each pass sorts only the groups that still have ties, using the rank of the suffix ``step`` bytes ahead,
    which doubles the length of the sorted prefix.
    """
    size = len(data)
    sorted_depth = min(depth, _INITIAL_DEPTH)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    digits = np.concatenate(
        (data.astype(np.int64) + 1, np.zeros(sorted_depth, np.int64))
    )
    keys = np.zeros(size, np.int64)
    for index in range(sorted_depth):
        keys *= 257
        keys += digits[index : index + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + depth, np.int32)
    indices = suffixes = np.arange(size)
    while len(indices):
        keys <<= _POSITION_BITS
        keys |= suffixes
        keys.sort()
        suffix_array[indices] = suffixes = keys & MAX_SHARD_BYTES
        if sorted_depth == depth:
            break
        keys >>= _POSITION_BITS
        boundaries = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[suffixes] = group_ranks = np.maximum.accumulate(
            (indices + 1) * boundaries[:-1]
        )
        unsorted = np.flatnonzero(~(boundaries[:-1] & boundaries[1:]))
        indices = indices.take(unsorted)
        suffixes = suffixes.take(unsorted)
        step = min(sorted_depth, depth - sorted_depth)
        keys = group_ranks.take(unsorted) << _POSITION_BITS | rank[step:].take(suffixes)
        sorted_depth += step
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``depth``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one from one suffix to the next, so each
    comparison resumes from there. For vectorization, the text is split into short lanes that advance in lockstep.
    """
    size = len(data)
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    words = sliding_uint64(data, depth + 8).copy()
    lcp = np.empty(size, np.int64)
    matched = np.zeros(-(-size // _LANE_BYTES), np.int64)
    for step in range(min(_LANE_BYTES, size)):
        pos = np.arange(step, size, _LANE_BYTES)
        pred_pos = predecessor[step::_LANE_BYTES].copy()
        max_lcp = np.minimum(depth, size - np.maximum(pos, pred_pos))
        matched = matched[: len(pos)]
        # Suffixes that tie at the full depth are ordered by position, which implies nothing about the order of the
        # two suffixes one byte later. Their match length is reusable only if those are also adjacent.
        can_reuse = (matched < depth) | (pred_pos == predecessor.take(pos - 1) + 1)
        matched = np.maximum(matched - 1, 0) * can_reuse
        n_equal = _count_matching_bytes(words, pos + matched, pred_pos + matched)
        matched += n_equal
        lanes = np.flatnonzero((n_equal == 8) & (matched < max_lcp))
        while len(lanes):
            n_equal = _count_matching_bytes(
                words, pos[lanes] + matched[lanes], pred_pos[lanes] + matched[lanes]
            )
            matched[lanes] += n_equal
            lanes = lanes[(n_equal == 8) & (matched[lanes] < max_lcp[lanes])]
        lcp[step::_LANE_BYTES] = matched = np.minimum(matched, max_lcp)
    return lcp.take(suffix_array)


class MergedStringIndex:
    """Sorted index of the distinct strings in all merged shards, mapping each to its first owner."""

    def __init__(self, width: int):
        self._strings = np.empty(0, f"S{width}")
        self._owners = np.empty(0, np.int64)

    def merge(self, strings: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Merge the next shard's sorted ``strings`` by binary search and return the first owner of each."""
        indices = np.searchsorted(self._strings, strings)
        exists = indices < len(self._strings)
        exists[exists] = self._strings[indices[exists]] == strings[exists]
        owners = owners.copy()
        owners[exists] = self._owners[indices[exists]]
        self._strings = np.insert(self._strings, indices[~exists], strings[~exists])
        self._owners = np.insert(self._owners, indices[~exists], owners[~exists])
        return owners


def find_first_owners(
    shard: Ragged,
    owners: np.ndarray,
    width: int,
    merged_index: MergedStringIndex | None = None,
) -> np.ndarray:
    """Return, for each shard position, the minimum owner among the texts containing the window that starts there.

    Positions where no window fits get the maximum int64. If ``merged_index`` is given, the shard is merged into it.
    """
    suffix_array = build_suffix_array(shard.values, width)
    group_ids = np.cumsum(
        build_lcp_array(shard.values, suffix_array, width) < width, dtype=np.int32
    )
    valid_indices = np.flatnonzero(window_start_mask(shard, width).take(suffix_array))
    windows, (starts, sizes) = suffix_array.take(valid_indices), find_runs(
        group_ids.take(valid_indices)
    )
    min_owners = np.minimum.reduceat(
        np.repeat(owners, shard.lengths).take(windows), starts
    )
    if merged_index is not None:
        strings = np.ndarray(
            len(shard.values) - width + 1, f"S{width}", shard.values, strides=(1,)
        )
        min_owners = merged_index.merge(strings[windows.take(starts)], min_owners)
    owner_by_position = np.full(len(shard.values), np.iinfo(np.int64).max)
    owner_by_position[windows] = np.repeat(min_owners, sizes)
    return owner_by_position


def window_start_mask(texts: Ragged, width: int) -> np.ndarray:
    """Return a mask of the positions where a window of ``width`` bytes fits within a single text."""
    mask = np.ones(len(texts.values), bool)
    tail_lengths = np.minimum(texts.lengths, width - 1)
    mask[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def _count_matching_bytes(
    words: np.ndarray, left_pos: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Count the bytes before the first mismatch at each pair of positions, up to eight."""
    diff_bits = words.take(left_pos) ^ words.take(right_pos)
    return np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
