"""Vectorised building blocks for the numpy code that runs inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Rows of varying length in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Cut ``values`` into consecutive rows."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: str = "u1") -> Self:
        """View a binary or string column without nulls as rows of ``dtype``."""
        column = column.cast(pa.large_binary())
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """The rows that hold the values at ``positions``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in the given order."""
        return gather(
            self.values, self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )

    def to_binary(self) -> pa.Array:
        """One binary value per row, holding the bytes of its values."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """One list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` of every pair, end to end."""
    positions = np.repeat(
        starts - (np.cumsum(lengths, dtype=np.int64) - lengths), lengths
    )
    positions += np.arange(len(positions))
    return positions


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Copy slices of ``values`` into rows."""
    return Ragged.of_lengths(values.take(concat_ranges(starts, lengths)), lengths)


def split_intervals(
    starts: np.ndarray, ends: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cut intervals into pieces of ``most`` and a shorter last one. Empty intervals give no piece."""
    counts = np.maximum(-((starts - ends) // most), 0)
    piece_starts = np.repeat(starts, counts) + most * concat_ranges(
        np.zeros_like(counts), counts
    )
    return piece_starts, np.minimum(piece_starts + most, np.repeat(ends, counts))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that the half-open intervals cover, in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate((starts[:1], starts[gaps + 1])), np.concatenate(
        (ends[gaps], ends[-1:])
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of every run of neighbours that are equal in all ``columns``."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most ``limit``; a heavier item stands alone."""
    totals = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(totals):
        end = max(
            start + 1,
            int(
                np.searchsorted(totals, totals[start] - weights[start] + limit, "right")
            ),
        )
        yield slice(start, end)
        start = end


def sliding_uint64(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """The eight bytes from every position, and from ``beyond`` more, as little-endian numbers padded with zeros."""
    padded = np.concatenate((data, np.zeros(beyond + 8, np.uint8)))
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=(1,))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling the width that is covered."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit numbers one to one, so that every bit affects all others (the SplitMix64 finaliser)."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values
