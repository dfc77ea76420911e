"""Anchors (minimizers) for locating candidate duplicate substrings across documents and co-locating them.

Each sliding window of a text has one anchor: its half-width substring with the smallest hash. Identical windows have
identical anchors, and adjacent windows usually share an anchor, so there are far fewer anchors than windows.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, octet_length

from riskloom.llm.arrays import (
    Ragged,
    sliding_uint64,
    gather,
    concat_ranges,
    find_runs,
    splitmix64,
    sliding_minimum,
)
from riskloom.llm.exchange import buffer_records, shuffle_records
from riskloom.llm.spans import select_texts_with_id
from riskloom.llm.suffix_arrays import window_start_mask
from riskloom.llm.tables import estimate_num_partitions, repartition_if_small, stored
from riskloom.llm.tasks import Batches, Columns, split_batches_by_bytes, map_batches

TEXT_BYTES_PER_BUCKET = 2 << 20

_WINDOW_BATCH_SIZE = 1 << 15
_REGION_SCHEMA = "doc_id long, variant int, start int, first_anchor int, last_anchor int, likeness long, text binary"
_POSITION_MASK = np.uint64((1 << 21) - 1)
_ANCHOR_DTYPE = np.dtype(
    [("key", "<u4"), ("doc_id", "<i8"), ("position", "<i4"), ("shared", "?")]
)
_WINDOW_HASH_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("position", "<i4")])


def find_candidate_regions(
    docs: DataFrame, width: int, max_region_bytes: int
) -> DataFrame:
    """Return text regions that cover every window that may also occur in another document.

    Regions are limited to roughly ``max_region_bytes``. Each row has the region's ``text``, its ``start`` offset in
    the document, the offsets of the first and last shared anchor within the region, and a MinHash value
    (``likeness``) that tends to match for heavily overlapping regions.
    """
    anchors_df = stored(
        find_shared_anchors(select_texts_with_id(repartition_if_small(docs)), width)
    )
    texts_df = select_texts_with_id(docs).join(
        anchors_df.hint("shuffle_hash"), "doc_id"
    )

    def extract_regions(batches: Batches) -> Iterator[Columns]:
        return (
            _extract_regions(batch, width, max_region_bytes)
            for batch in split_batches_by_bytes(batches, "text")
        )

    return map_batches(texts_df, extract_regions, _REGION_SCHEMA)


def find_shared_anchors(texts_df: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, anchors`` with the positions of the anchors that may also occur in another document.

    There are no false negatives; hash collisions only add false positives. When a task has already seen an anchor in
    two documents, it sends one occurrence to the anchor's bucket and spreads the rest across buckets, so that common
    passages do not cause skew.
    """

    def partition_anchors(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for anchors in buffer_records(_extract_anchors(batches, width)):
            records = np.empty(len(anchors), _ANCHOR_DTYPE)
            records["key"], records["doc_id"], records["position"] = (
                anchors["hash"],
                anchors["doc_id"],
                anchors["position"],
            )
            order = _argsort_keys(records["key"])
            hashes = anchors["hash"].take(order)
            starts, sizes = find_runs(hashes)
            records = records.take(order)
            records["shared"] = np.repeat(
                _spans_multiple_documents(records["doc_id"], starts), sizes
            )
            use_random_key = records["shared"].copy()
            use_random_key[starts] = False
            yield records, np.where(
                use_random_key, splitmix64(np.arange(len(anchors))), hashes >> 32
            )

    def filter_shared_anchors(records: np.ndarray) -> Columns:
        records = records.take(_argsort_keys(records["key"]))
        starts, sizes = find_runs(records["key"])
        is_shared = _spans_multiple_documents(
            records["doc_id"], starts
        ) | np.logical_or.reduceat(records["shared"], starts)
        records = records[np.repeat(is_shared, sizes)]
        return records["doc_id"], records["position"]

    num_buckets = estimate_num_partitions(
        texts_df, octet_length("text"), TEXT_BYTES_PER_BUCKET
    )
    positions_df = shuffle_records(
        texts_df.select("doc_id", "text"),
        _ANCHOR_DTYPE,
        num_buckets,
        partition_anchors,
        filter_shared_anchors,
        "doc_id long, position int",
    )
    return (
        positions_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("position").alias("anchors"))
    )


def compute_window_anchors(
    data: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position and the substring hash at each position. ``data`` must not exceed 2 MB."""
    num_positions = max(len(data) - width // 2 + 1, 0)
    hashes = _hash_at_positions(
        sliding_uint64(data).copy(), slice(num_positions), width // 2
    )
    packed = hashes & ~_POSITION_MASK | np.arange(num_positions, dtype=np.uint64)
    return (sliding_minimum(packed, width - width // 2 + 1) & _POSITION_MASK).view(
        np.int64
    ), hashes


def has_shared_window_hash(
    texts: Ragged, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the texts with a window hash that also occurs in another document (no false negatives)."""
    window_counts = np.maximum(texts.lengths - width + 1, 0)
    keys = (
        splitmix64(
            _hash_at_positions(
                sliding_uint64(texts.values),
                concat_ranges(texts.offsets[:-1], window_counts),
                width,
            )
        )
        >> 32
    )
    order = _argsort_keys(keys)
    starts, sizes = find_runs(keys.take(order))
    rows = np.repeat(np.arange(len(texts)), window_counts).take(order)
    is_shared = np.zeros(len(texts), bool)
    is_shared[
        rows[np.repeat(_spans_multiple_documents(doc_ids.take(rows), starts), sizes)]
    ] = True
    return is_shared


def _hash_at_positions(
    words: np.ndarray, positions: np.ndarray | slice, length: int
) -> np.ndarray:
    offsets = np.array([*range(0, length - 8, 8), max(length - 8, 0)])
    # For substrings shorter than eight bytes, left-shift the multiplier so the trailing bytes overflow out of the hash.
    multipliers = (splitmix64(offsets) | 1) << 8 * max(8 - length, 0)
    return reduce(
        np.add,
        (
            words[offset:][positions] * multiplier
            for offset, multiplier in zip(offsets, multipliers)
        ),
    )


def _extract_anchors(batches: Batches, width: int) -> Iterator[np.ndarray]:
    for batch in split_batches_by_bytes(batches, "text"):
        texts = Ragged.of_binary(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        is_window_start = window_start_mask(texts, width)
        for start in range(0, len(texts.values), _WINDOW_BATCH_SIZE):
            anchors, hashes = compute_window_anchors(
                texts.values[start : start + _WINDOW_BATCH_SIZE + width - 1], width
            )
            anchors = anchors[is_window_start[start : start + len(anchors)]]
            anchors = anchors.take(find_runs(anchors)[0])
            rows = texts.row_at(start + anchors)
            records = np.empty(len(anchors), _WINDOW_HASH_DTYPE)
            records["hash"], records["doc_id"] = splitmix64(
                hashes.take(anchors)
            ), doc_ids.take(rows)
            records["position"] = start + anchors - texts.offsets.take(rows)
            yield records


def _extract_regions(
    batch: pa.RecordBatch, width: int, max_region_bytes: int
) -> Columns:
    texts = Ragged.of_binary(batch["text"])
    max_anchor_offset = width - width // 2
    rows = np.repeat(np.arange(len(texts)), batch["anchors"].value_lengths().to_numpy())
    anchor_offsets = batch["anchors"].flatten().to_numpy()
    # Rows with a duplicate doc_id receive each other's anchors, which may be out of bounds for their own text.
    in_bounds = (
        np.maximum(anchor_offsets - max_anchor_offset, 0) <= texts.lengths[rows] - width
    )
    rows, positions = rows[in_bounds], np.sort(
        (texts.offsets[rows] + anchor_offsets)[in_bounds]
    )
    segment_ids = np.cumsum(np.diff(positions, prepend=0) > max_anchor_offset + 1)
    run_starts, run_lengths = find_runs(
        rows, segment_ids, (positions - texts.offsets[rows]) // max_region_bytes
    )

    hashes = splitmix64(
        _hash_at_positions(sliding_uint64(texts.values), positions, width // 2)
    )
    min_hashes = np.minimum.reduceat(hashes, run_starts).view(np.int64)
    rows = rows[run_starts]
    first_anchors = positions[run_starts]
    last_anchors = positions[run_starts + run_lengths - 1]
    starts = np.maximum(first_anchors - max_anchor_offset, texts.offsets[rows])
    ends = np.minimum(last_anchors + width, texts.offsets[rows + 1])
    source_columns = (
        batch["doc_id"].take(rows),
        batch["variant"].take(rows),
        starts - texts.offsets[rows],
    )
    return (
        *source_columns,
        first_anchors - starts,
        last_anchors - starts,
        min_hashes,
        gather(texts.values, starts, ends - starts).to_binary(),
    )


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort 32-bit keys. Sorting packed key-index pairs is several times faster than argsort."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 0xFFFFFFFF).view(np.int64)


def _spans_multiple_documents(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    change_counts = np.cumsum(
        np.diff(doc_ids, prepend=doc_ids[:1]) != 0, dtype=np.int32
    )
    return change_counts.take(
        np.append(starts[1:], len(doc_ids)) - 1
    ) > change_counts.take(starts)
