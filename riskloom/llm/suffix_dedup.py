"""Exact substring deduplication with suffix arrays: removes passages that occur in an earlier document.

1. Anchors prefilter text that cannot occur in any other document. This step neither drops nor confirms a match.
2. Candidate regions are sorted so that similar ones are adjacent, then split into shards. Each shard's suffix and LCP
   arrays identify its equal windows, and hence the duplicates within the shard. However frequent a passage is, only
   the first document that contains it in each shard passes it to the next stage.
3. Unresolved windows are partitioned by anchor, so equal windows land in the same bucket. Each bucket is indexed shard
   by shard in document order, merging each shard's sorted strings into those of earlier shards by binary search. A
   string already in the index is a duplicate. Text that shares no hash with another document in the bucket is skipped.

Partitioning by anchor keeps the work linear: without it, every pair of shards would have to be merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from riskloom.llm.anchors import (
    has_shared_window_hash,
    find_candidate_regions,
    compute_window_anchors,
)
from riskloom.llm.arrays import Ragged, gather, slice_by_weight, find_runs, splitmix64
from riskloom.llm.spans import SPAN_SCHEMA, remove_spans
from riskloom.llm.suffix_arrays import (
    MergedStringIndex,
    find_first_owners,
    window_start_mask,
)
from riskloom.llm.tables import estimate_num_partitions, stored, materialize_and_cleanup
from riskloom.llm.tasks import (
    Batches,
    Columns,
    split_batches_by_bytes,
    map_batches,
    align_batches_to_groups,
)

WINDOW_BYTES = 50
MAX_WINDOW_BYTES = 10_000

# Keep shards small so their arrays fit in the CPU cache. Each bucket holds a few shards.
SHARD_BYTES = 48 << 10
BUCKET_BYTES = 192 << 10
CROWDED_ROUTE_BYTES = 1 << 20

_POSITION_COLUMNS = ("doc_id", "variant", "start")


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_BYTES, whole_characters: bool = False
) -> DataFrame:
    """Remove every ``width``-byte window of ``text`` that also occurs in a document with a smaller ``doc_id``.

    Matching uses the input's UTF-8 bytes and never crosses document boundaries. All rows are returned, with ``kept``,
    ``removed`` and ``n_removed`` added or replaced as described in ``remove_spans``; ``whole_characters`` ensures that
    ``kept`` is valid text. Null text is treated as empty, and long text is never truncated. Rows with the same id are
    not deduplicated against each other. Rows with a null id are excluded from matching and keep their full text. An
    empty input gives an empty result.
    """
    return remove_spans(
        docs,
        materialize_and_cleanup(lambda: find_duplicate_spans(docs, width)),
        whole_characters=whole_characters,
    )


def find_duplicate_spans(docs: DataFrame, width: int = WINDOW_BYTES) -> DataFrame:
    """Return possibly overlapping byte ranges whose union is exactly what ``remove_repeated_passages`` removes."""
    if not 2 <= width <= MAX_WINDOW_BYTES:
        raise ValueError(f"width must be from 2 to {MAX_WINDOW_BYTES}")
    shard_bytes = SHARD_BYTES

    def search_within_shards(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, "text"):
            is_duplicate = _mark_duplicate_windows(batch, width, shard_bytes)
            starts, lengths = _windows_to_ranges(is_duplicate, width)
            yield *_to_document_spans(batch, starts, lengths), pa.nulls(
                len(starts)
            ), pa.nulls(len(starts))
            yield _extract_unresolved_segments(batch, is_duplicate, width)

    def search_across_shards(batches: Batches) -> Iterator[Columns]:
        for bucket in _split_by_bucket(batches):
            is_candidate = has_shared_window_hash(
                Ragged.of_binary(bucket["text"]), bucket["doc_id"].to_numpy(), width
            )
            merged_index = MergedStringIndex(width)
            for batch in split_batches_by_bytes([bucket.filter(is_candidate)], "text"):
                yield _to_document_spans(
                    batch,
                    *_windows_to_ranges(
                        _mark_duplicate_windows(
                            batch, width, shard_bytes, merged_index
                        ),
                        width,
                    ),
                )

    # Regions with equal ``likeness`` need not be co-located, so Spark may split a partition skewed by a common passage.
    regions = (
        find_candidate_regions(docs, width, shard_bytes)
        .hint("rebalance", "likeness")
        .sortWithinPartitions("likeness")
    )
    shard_results = stored(
        map_batches(
            regions, search_within_shards, f"{SPAN_SCHEMA}, route long, text binary"
        )
    )
    bucketed = _routed(shard_results.where("route IS NOT NULL"), width)
    cross_shard_spans = map_batches(
        bucketed.repartition("bucket").sortWithinPartitions("bucket", "doc_id"),
        search_across_shards,
        SPAN_SCHEMA,
    )
    return stored(cross_shard_spans).unionByName(
        shard_results.where("route IS NULL").drop("route", "text")
    )


def _mark_duplicate_windows(
    batch: pa.RecordBatch,
    width: int,
    shard_bytes: int,
    merged_index: MergedStringIndex | None = None,
) -> np.ndarray:
    """Return a byte mask marking the start of each window that also occurs under a smaller ``doc_id``, either in the
    same shard or in ``merged_index``. Identical texts are indexed only once."""
    encoded = batch["text"].dictionary_encode()
    doc_ids = batch["doc_id"].to_numpy()
    distinct_texts = Ragged.of_binary(encoded.dictionary)
    text_indices = encoded.indices.to_numpy()
    owners = np.full(len(distinct_texts), doc_ids.max())
    np.minimum.at(owners, text_indices, doc_ids)
    owners_by_shard = [
        find_first_owners(
            Ragged.of_binary(encoded.dictionary[shard]),
            owners[shard],
            width,
            merged_index,
        )
        for shard in slice_by_weight(distinct_texts.lengths, shard_bytes)
    ]
    owners_by_row = Ragged(
        np.concatenate(owners_by_shard), distinct_texts.offsets
    ).take(text_indices)
    return owners_by_row.values < np.repeat(doc_ids, owners_by_row.lengths)


def _extract_unresolved_segments(
    regions: pa.RecordBatch, is_duplicate: np.ndarray, width: int
) -> Columns:
    """Group windows not yet marked as duplicates into runs by anchor, and return each run's span, route and bytes."""
    texts = Ragged.of_binary(regions["text"])
    starts, lengths = _windows_to_ranges(
        window_start_mask(texts, width) & ~is_duplicate, width
    )
    unresolved = gather(texts.values, starts, lengths)
    anchors, hashes = compute_window_anchors(unresolved.values, width)
    windows = np.flatnonzero(window_start_mask(unresolved, width))
    run_starts, run_sizes = find_runs(anchors.take(windows))
    windows, anchors = windows[run_starts], anchors[windows[run_starts]]

    shifts = (starts - unresolved.offsets[:-1])[unresolved.row_at(windows)]
    rows = texts.row_at(windows + shifts)
    anchor_offsets = anchors + shifts - texts.offsets[rows]
    in_range = (anchor_offsets >= regions["first_anchor"].to_numpy()[rows]) & (
        anchor_offsets <= regions["last_anchor"].to_numpy()[rows]
    )
    starts = (windows + shifts)[in_range]
    lengths = run_sizes[in_range] + width - 1
    routes = splitmix64(hashes[anchors[in_range]]).view(np.int64)
    return (
        *_to_document_spans(regions, starts, lengths),
        routes,
        gather(texts.values, starts, lengths).to_binary(),
    )


def _routed(segments: DataFrame, width: int) -> DataFrame:
    """Assign each segment to a bucket.

    Segments of a skewed anchor that would overflow a bucket are routed by content instead, which resolves every copy
    except those in the first document. Only those first copies are exploded into individually routed windows.
    """
    size = col("end") - col("start")
    num_buckets = estimate_num_partitions(segments, size, BUCKET_BYTES)
    route_sizes = segments.groupBy("route").agg(F.sum(size).alias("bytes"))
    skewed_routes = stored(route_sizes.where(col("bytes") > CROWDED_ROUTE_BYTES))
    if not skewed_routes.isEmpty():
        skewed_segments = stored(segments.join(skewed_routes, "route", "left_semi"))
        owners = skewed_segments.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
        first_copies = stored(
            skewed_segments.where(size > width).join(
                owners, ["text", "doc_id"], "left_semi"
            )
        )
        fragments = skewed_segments.select(*_POSITION_COLUMNS, "text").unionByName(
            _explode_windows(first_copies, width)
        )
        segments = (
            segments.join(skewed_routes, "route", "left_anti")
            .drop("end")
            .unionByName(_route_with_salting(fragments))
        )
    return segments.select(
        pmod("route", lit(num_buckets)).alias("bucket"), *_POSITION_COLUMNS, "text"
    )


def _explode_windows(segments: DataFrame, width: int) -> DataFrame:
    shifted = segments.withColumn(
        "shift", explode(sequence(lit(0), col("end") - col("start") - width))
    )
    start = col("start") + col("shift")
    window = substring("text", col("shift") + 1, lit(width))
    return shifted.select(
        "doc_id", "variant", start.alias("start"), window.alias("text")
    )


def _route_with_salting(fragments: DataFrame) -> DataFrame:
    """Route fragments by content hash, salting any text whose copies exceed one shard. Its first occurrence is
    replicated to every salt value, so each other copy is still compared against it."""
    num_salts = ceil(F.sum(length("text")) / SHARD_BYTES).alias("shares")
    hot_keys = stored(
        fragments.groupBy("text")
        .agg(num_salts, F.min(struct(*_POSITION_COLUMNS)).alias("first"))
        .where("shares > 1")
    )
    first_copies = hot_keys.select(
        "first.*", "text", explode(sequence(lit(0), col("shares") - 1)).alias("share")
    )
    salt = pmod(xxhash64(*_POSITION_COLUMNS), coalesce("shares", lit(1))).alias("share")
    salted = fragments.join(hot_keys.drop("first"), "text", "left").select(
        *_POSITION_COLUMNS, "text", salt
    )
    return salted.unionByName(first_copies).select(
        *_POSITION_COLUMNS, "text", xxhash64("text", "share").alias("route")
    )


def _split_by_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch, starts, sizes in align_batches_to_groups(batches, ["bucket"]):
        for start, size in zip(starts, sizes):
            yield batch.slice(start, size)


def _windows_to_ranges(mask: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and byte length of each run of consecutive windows set in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2] + width - 1


def _to_document_spans(
    batch: pa.RecordBatch, batch_starts: np.ndarray, lengths: np.ndarray
) -> Columns:
    """Convert byte ranges in the batch's concatenated texts to document-relative spans."""
    texts = Ragged.of_binary(batch["text"])
    rows = texts.row_at(batch_starts)
    doc_ids, variants, row_starts = (
        batch[name].to_numpy().take(rows) for name in ("doc_id", "variant", "start")
    )
    starts = row_starts + batch_starts - texts.offsets.take(rows)
    return doc_ids, variants, starts, starts + lengths
