"""Re-Pair compression: encode a token id sequence as a grammar whose rules replace frequent symbol pairs."""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import concat_ranges, find_runs

# A rule costs three integers to store and saves one per use, so it only saves space with four or more uses.
MIN_PAIR_COUNT = 4


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``terminals`` are token ids. Symbol ``terminals + r`` expands to ``left[r]``
    followed by ``right[r]``, for a total of ``lengths[r]`` ids. ``sequence`` is the compressed input.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, end)``, using the rule lengths to expand only the symbols in that range."""
        symbol_lengths = np.concatenate(
            (np.ones(self.terminals, np.int64), self.lengths)
        )
        offsets = np.concatenate(([0], np.cumsum(symbol_lengths.take(self.sequence))))
        end = offsets[-1] if end is None else min(end, offsets[-1])
        if start >= end:
            return np.empty(0, "<u4")
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, end)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], "<u4")
        while len(symbols):
            # A nonterminal is written as a placeholder and later overwritten by its leftmost token id.
            ids[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            rules = symbols.take(nonterminal_indices).astype(np.int64) - self.terminals
            positions = positions.take(nonterminal_indices)
            left = self.left.take(rules)
            symbols = np.concatenate((left, self.right.take(rules)))
            positions = np.concatenate(
                (positions, positions + symbol_lengths.take(left))
            )
        return ids[start - offsets[first] : end - offsets[first]]


def compress(ids: np.ndarray, min_uses: int = MIN_PAIR_COUNT) -> Grammar:
    """Iteratively replace frequent pairs with new symbols until no pair can be replaced ``min_uses`` times.

    Classic Re-Pair replaces only the most frequent pair in each pass. Here, a pass replaces every occurrence of a pair
    that is more frequent than the two pairs overlapping it, since the classic algorithm would replace those first.
    """
    sequence = ids.astype(np.uint32)
    is_merged = np.zeros(len(ids), bool)
    num_terminals = num_symbols = int(sequence.max(initial=0)) + 1
    symbol_lengths = np.ones(num_terminals + len(ids) // min_uses, np.int64)
    left = [np.empty(0, np.uint32)]
    right = [np.empty(0, np.uint32)]

    # An infrequent pair stays infrequent when one of its symbols is merged into a rule, so each pass processes only
    # the ``active`` symbols. ``source_indices`` maps them to the sequence; ``is_pair_start`` marks the pairs to count.
    active = sequence.copy()
    source_indices = np.arange(len(ids))
    is_pair_start = np.arange(len(ids)) < len(ids) - 1
    while len(active):
        overlap_positions = _find_overlapping_pairs(active, is_pair_start)
        is_pair_start[overlap_positions] = False
        frequent_positions, pair_counts = _find_frequent_pairs(
            active, np.flatnonzero(is_pair_start), num_symbols, min_uses
        )
        if not len(frequent_positions):
            break
        rank_by_position = _rank_pairs(frequent_positions, pair_counts, len(active))
        positions, use_counts = _select_pairs_to_replace(
            rank_by_position, frequent_positions, pair_counts, min_uses
        )
        last_occurrences = positions.take(np.cumsum(use_counts) - 1)
        left.append(active.take(last_occurrences))
        right.append(active.take(last_occurrences + 1))
        new_symbols = np.arange(
            num_symbols, num_symbols + len(use_counts), dtype=np.uint32
        )
        symbol_lengths[new_symbols] = symbol_lengths.take(
            left[-1]
        ) + symbol_lengths.take(right[-1])
        num_symbols += len(new_symbols)
        sequence[source_indices.take(positions)] = active[positions] = np.repeat(
            new_symbols, use_counts
        )
        is_merged[source_indices[1:].take(positions)] = True

        is_pair_start = rank_by_position[1:] > 0
        is_pair_start[overlap_positions] = True
        is_pair_start[positions] = is_pair_start[1:].take(positions)
        keep_mask = is_pair_start | np.roll(is_pair_start, 1)
        keep_mask[1:][positions] = False
        remaining = np.flatnonzero(keep_mask)
        active = active.take(remaining)
        source_indices = source_indices.take(remaining)
        is_pair_start = is_pair_start.take(remaining)
    sequence = sequence.take(np.flatnonzero(~is_merged))
    return Grammar(
        num_terminals,
        np.concatenate(left),
        np.concatenate(right),
        symbol_lengths[num_terminals:num_symbols],
        sequence,
    )


def _find_overlapping_pairs(
    active: np.ndarray, is_pair_start: np.ndarray
) -> np.ndarray:
    """Return the position of every second pair in a run of one symbol, as overlapping pairs can't both be replaced."""
    repeat_positions = np.flatnonzero((active[:-1] == active[1:]) & is_pair_start[:-1])
    _, run_lengths = find_runs(repeat_positions - np.arange(len(repeat_positions)))
    return repeat_positions[
        concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 1
    ]


def _find_frequent_pairs(
    active: np.ndarray, positions: np.ndarray, num_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions, grouped by pair, and the counts of the pairs that occur at least ``min_uses`` times."""
    pair_keys = (active[:-1] * np.uint64(num_symbols) + active[1:]).take(positions)
    position_bits = len(active).bit_length()
    if (num_symbols * num_symbols).bit_length() + position_bits <= 64:
        pair_keys <<= position_bits
        pair_keys |= positions.view(np.uint64)
        pair_keys.sort()
        positions = (pair_keys & ((1 << position_bits) - 1)).view(np.int64)
        pair_keys >>= position_bits
    else:
        order = np.argsort(pair_keys, kind="stable")
        pair_keys = pair_keys[order]
        positions = positions[order]
    starts, pair_counts = find_runs(pair_keys)
    frequent_indices = np.flatnonzero(pair_counts >= min_uses)
    return positions.take(
        concat_ranges(starts.take(frequent_indices), pair_counts.take(frequent_indices))
    ), pair_counts.take(frequent_indices)


def _rank_pairs(
    positions: np.ndarray, pair_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return the frequency rank of the pair starting at each position (zero if infrequent), after one leading zero."""
    ranks = np.empty(len(pair_counts), np.int32)
    ranks[np.argsort(pair_counts, kind="stable")] = np.arange(1, len(pair_counts) + 1)
    rank_by_position = np.zeros(length + 1, np.int32)
    rank_by_position[1:][positions] = np.repeat(ranks, pair_counts)
    return rank_by_position


def _select_pairs_to_replace(
    rank_by_position: np.ndarray,
    positions: np.ndarray,
    pair_counts: np.ndarray,
    min_uses: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and counts of local rank maxima, for pairs that have at least ``min_uses`` of them.

    Every occurrence of the most frequent pair outranks both neighbours, so each pass makes progress.
    """
    is_local_max = (
        (rank_by_position[1:-1] > rank_by_position[:-2])
        & (rank_by_position[1:-1] > rank_by_position[2:])
    ).take(positions)
    use_counts = np.add.reduceat(
        is_local_max, np.cumsum(pair_counts) - pair_counts, dtype=np.int64
    )
    has_min_uses = use_counts >= min_uses
    return (
        positions.take(
            np.flatnonzero(is_local_max & np.repeat(has_min_uses, pair_counts))
        ),
        use_counts[has_min_uses],
    )
