"""Passage deduplication using content-defined chunking.

A rolling gear hash is computed over the text, and a chunk ends wherever the hash is the local minimum within a radius.
Boundaries depend only on the surrounding bytes, so an insertion shifts later boundaries along with their text, and a
copied passage produces the same chunks at any offset. Using local minima instead of testing the hash against a mask
makes very long chunks rare, which allows short passages to be detected reliably.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, struct, when

from riskloom.llm.arrays import (
    Ragged,
    find_runs,
    splitmix64,
    sliding_minimum,
    split_intervals,
)
from riskloom.llm.exchange import buffer_records, shuffle_records
from riskloom.llm.spans import SPAN_SCHEMA, remove_spans, select_texts_with_id
from riskloom.llm.tables import estimate_num_partitions, repartition_if_small, stored
from riskloom.llm.tasks import Batches, Columns, split_batches_by_bytes

# Chunks average 2 * RADIUS + 1 bytes. Only duplicate runs of MIN_RUN bytes or more are removed, to keep common phrases.
RADIUS = 16
MIN_RUN = 96
MAX_CHUNK_RADII = 16
TEXT_BYTES_PER_BUCKET = 4 << 20

# A 16-bit gear hash depends only on the last 16 bytes.
_GEAR_BITS = 16
_GEAR_TABLE = (splitmix64(np.arange(256)) >> 48).astype(np.uint16)
_CHUNK_DTYPE = np.dtype(
    [
        ("digest", "<u8", 2),
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("repeat", "?"),
    ]
)


def remove_repeated_chunks(
    docs: DataFrame, radius: int = RADIUS, min_run: int = MIN_RUN
) -> DataFrame:
    """Remove each run of at least ``min_run`` bytes whose chunks all occur in documents with a smaller ``doc_id``.

    The parts of a passage before its first chunk boundary and after its last are kept, and multi-byte characters are
    never split. Every row is returned with the remaining ``text``, and with ``removed`` (half-open byte ranges of the
    input) and ``n_removed`` added or replaced. Null text stays null, and long text is chunked without truncation.
    Rows with the same ID are not deduplicated against each other, rows with a null ID are excluded from matching and
    keep their full text, and an empty input produces an empty output.
    """
    spans_df = stored(find_duplicate_chunks(docs, radius))
    deduplicated_df = remove_spans(
        docs.select("doc_id", "text", struct(docs.drop("text")["*"]).alias("row")),
        spans_df,
        min_run,
        True,
    )
    remaining_text = when(col("text").isNotNull(), col("kept").cast("string"))
    columns = {name: col("row")[name] for name in docs.columns}
    columns |= {
        "text": remaining_text,
        "removed": col("removed"),
        "n_removed": col("n_removed"),
    }
    return deduplicated_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def find_duplicate_chunks(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return the byte range of each chunk whose 128-bit digest also occurs in a document with a smaller ``doc_id``.

    Each task marks duplicates locally before the shuffle and spreads them across buckets, so that common chunks do
    not cause skew.
    """

    def partition_chunks(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunks in map(
            _mark_duplicate_chunks, buffer_records(_extract_chunks(batches, radius))
        ):
            random_keys = splitmix64(
                splitmix64(chunks["doc_id"]) ^ splitmix64(chunks["start"])
            )
            yield chunks, np.where(
                chunks["repeat"], random_keys, chunks["digest"][:, 1]
            )

    def extract_duplicate_spans(chunks: np.ndarray) -> Columns:
        chunks = _mark_duplicate_chunks(chunks)
        duplicates = chunks[chunks["repeat"]]
        return (
            duplicates["doc_id"],
            duplicates["variant"],
            duplicates["start"],
            duplicates["start"] + duplicates["size"],
        )

    num_buckets = estimate_num_partitions(
        docs, octet_length("text"), TEXT_BYTES_PER_BUCKET
    )
    return shuffle_records(
        select_texts_with_id(repartition_if_small(docs)),
        _CHUNK_DTYPE,
        num_buckets,
        partition_chunks,
        extract_duplicate_spans,
        SPAN_SCHEMA,
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``hash = 2 * hash + _GEAR_TABLE[byte]`` at every byte.

    The hash is linear, so it can be vectorised by doubling the window at each step.
    """
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_boundaries(texts: Ragged, radius: int = RADIUS) -> np.ndarray:
    """Return the chunk start offsets in ``texts.values``, followed by the end offset. Each text starts a new chunk."""
    # Pad between texts so that each text's boundaries are independent of its neighbours.
    padding = _GEAR_BITS + radius
    padded_positions = np.arange(len(texts.values)) + padding * (texts.owners() + 1)
    padded = np.zeros(len(texts.values) + padding * (len(texts) + 1), np.uint8)
    padded[padded_positions] = texts.values
    hashes = compute_gear_hashes(padded)
    window_minima = sliding_minimum(hashes, radius)
    centre_hashes = hashes[radius:-radius]
    is_boundary = (centre_hashes < window_minima[: -radius - 1]) & (
        centre_hashes <= window_minima[radius + 1 :]
    )
    boundaries = np.union1d(
        np.flatnonzero(is_boundary.take(padded_positions - radius)) + 1, texts.offsets
    )
    return np.append(
        split_intervals(boundaries[:-1], boundaries[1:], MAX_CHUNK_RADII * radius)[0],
        boundaries[-1],
    )


def _extract_chunks(batches: Batches, radius: int) -> Iterator[np.ndarray]:
    for batch in split_batches_by_bytes(batches, "text"):
        texts = Ragged.of_binary(batch["text"])
        boundaries, content = (
            find_chunk_boundaries(texts, radius),
            texts.values.tobytes(),
        )
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(content[start:end])
                for start, end in pairwise(boundaries.tolist())
            ]
        )
        rows = texts.row_at(boundaries[:-1])
        chunks = np.zeros(len(rows), _CHUNK_DTYPE)
        chunks["digest"] = np.frombuffer(digests, "<u8").reshape(-1, 2)
        chunks["doc_id"], chunks["variant"] = (
            batch["doc_id"].to_numpy()[rows],
            batch["variant"].to_numpy()[rows],
        )
        chunks["start"], chunks["size"] = boundaries[:-1] - texts.offsets[
            rows
        ], np.diff(boundaries)
        yield chunks


def _mark_duplicate_chunks(chunks: np.ndarray) -> np.ndarray:
    chunks = chunks.take(np.argsort(chunks["digest"][:, 0]))
    starts, sizes = find_runs(*chunks["digest"].T)
    chunks["repeat"] |= chunks["doc_id"] > np.repeat(
        np.minimum.reduceat(chunks["doc_id"], starts), sizes
    )
    return chunks
