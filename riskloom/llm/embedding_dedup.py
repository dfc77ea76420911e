"""Group near-duplicate embeddings by self-joining on spherical-cap LSH filters and verifying the candidate pairs.

Each vector passes dozens of filters, so the join uses a 16-byte sketch to reduce shuffle size. The full vector is
shuffled only to the filters where its sketch matches another one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, when

from riskloom.llm.arrays import Ragged, gather
from riskloom.llm.cap_filters import CapFilters
from riskloom.llm.components import connected_components, find_component_roots
from riskloom.llm.shingles import compute_intersection_sizes
from riskloom.llm.sign_sketches import SignSketches
from riskloom.llm.tables import repartition_if_small, stored
from riskloom.llm.tasks import Batches, Columns, map_batches
from riskloom.llm.tiles import iter_tiles, build_pair_tiles
from riskloom.llm.vectors import (
    ROUNDING_TOLERANCE,
    cosine_similarities,
    get_count_and_dimension,
    is_valid_vector,
    to_matrix,
    l2_normalize,
)

THRESHOLD = 0.95
RECALL = 0.999
TILE_ROWS = 512

_ROW_BATCH_SIZE = 1_024
# Fraction of the false-negative budget (1 - recall) allocated to the sketches. The filters get the rest.
_SKETCH_MISS_RATE = 0.01


def find_embedding_duplicate_groups(
    vectors_df: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the minimum id in the connected component) and ``kept`` per ``vec_id``.

    Two rows share an edge if the double-precision cosine similarity of their ``embedding`` is at least ``threshold``.
    An edge exactly at the threshold is found with probability ``recall``, which rises with similarity. Identical
    vectors are always connected and are deduplicated before comparison. Edges are counted in the task that finds
    them; the full edge list is never materialized.

    Vectors that are null, zero or contain a null or non-finite element have no edges, and shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the maximum valid vector. Rows with a null id and all other
    columns are ignored. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    grouped_by_id = vectors_df.where("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    deduped_df = stored(
        grouped_by_id.agg(
            F.max(when(is_valid_vector(), col("embedding"))).alias("embedding")
        )
    )
    grouped_by_embedding = deduped_df.where("embedding IS NOT NULL").groupBy(
        "embedding"
    )
    distinct_vectors_df = stored(
        grouped_by_embedding.agg(
            F.min("vec_id").alias("id"), count("*").alias("copies")
        )
    )

    sketch_miss_budget = _SKETCH_MISS_RATE * (1 - recall)
    filters = CapFilters.for_recall(
        *get_count_and_dimension(distinct_vectors_df),
        threshold,
        recall + sketch_miss_budget,
    )
    sketches = SignSketches.for_recall(
        filters.dimension, threshold, 1 - sketch_miss_budget
    )
    candidates_df = stored(
        distinct_vectors_df.join(
            stored(
                _find_candidate_filters(
                    repartition_if_small(distinct_vectors_df), filters, sketches
                )
            ),
            "id",
        )
    )
    tiles_df = build_pair_tiles(
        _assign_to_filters(repartition_if_small(candidates_df), filters), TILE_ROWS
    )
    matches_df = stored(_verify_candidates(tiles_df, filters.dimension, threshold))
    components_df = connected_components(
        matches_df.select(col("id").alias("node"), "other")
    ).toDF("id", "component")
    degrees_df = matches_df.groupBy("id").agg(F.sum("partners").alias("partners"))
    labels_df = (
        distinct_vectors_df.join(degrees_df, "id", "left")
        .join(components_df, "id", "left")
        .select(
            "embedding",
            (coalesce("partners", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "id").alias("component"),
        )
    )
    labelled_df = deduped_df.join(stored(labels_df), "embedding", "left").fillna(
        0, ["n_links"]
    )
    result_df = labelled_df.select(
        "vec_id", "n_links", coalesce("component", "vec_id").alias("component_id")
    )
    return result_df.withColumn("kept", col("vec_id") == col("component_id"))


def _find_candidate_filters(
    vectors_df: DataFrame, filters: CapFilters, sketches: SignSketches
) -> DataFrame:
    """Return ``id, promising``: for each vector, the filters that contain another vector with a similar sketch."""

    def compute_sketches(batches: Batches) -> Iterator[Columns]:
        for batch, unit_vectors, passed_filters in _decode_batches(batches, filters):
            row_indices = passed_filters.owners()
            yield batch["id"].take(row_indices), passed_filters.values, *sketches.of(
                unit_vectors
            ).take(row_indices, axis=1)

    def match_sketches(batches: Batches) -> Iterator[Columns]:
        for tile in iter_tiles(batches):
            bits, (left, right) = np.stack(
                [tile["low"].to_numpy(), tile["high"].to_numpy()]
            ), _split_tile_sides(tile)
            is_candidate = sketches.near(bits[:, left], bits[:, right]) & (
                left[:, None] != right
            )
            if is_candidate.any():
                rows = np.union1d(
                    left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
                )
                yield tile["id"].take(rows), tile["group"].take(rows)

    sketches_df = map_batches(
        vectors_df.select("id", "embedding"),
        compute_sketches,
        "id long, group long, low long, high long",
    )
    matches_df = map_batches(
        build_pair_tiles(sketches_df, TILE_ROWS), match_sketches, "id long, group long"
    )
    return matches_df.groupBy("id").agg(collect_set("group").alias("promising"))


def _assign_to_filters(candidates_df: DataFrame, filters: CapFilters) -> DataFrame:
    """Explode to one row per vector and ``promising`` filter, with the ids of all ``earlier`` filters it passes."""

    def explode_filters(batches: Batches) -> Iterator[Columns]:
        for batch, _, passed_filters in _decode_batches(batches, filters):
            row_indices = passed_filters.owners()
            candidate_filters = batch["promising"]
            candidate_rows = np.repeat(
                np.arange(len(batch)), candidate_filters.value_lengths().to_numpy()
            )
            candidate_keys = (
                candidate_filters.flatten().to_numpy() * len(batch) + candidate_rows
            )
            positions = np.flatnonzero(
                np.isin(
                    passed_filters.values * len(batch) + row_indices, candidate_keys
                )
            )
            row_starts = passed_filters.offsets[row_indices[positions]]
            earlier_filters = gather(
                passed_filters.values, row_starts, positions - row_starts
            ).to_binary()
            yield *batch.drop_columns("promising").take(
                row_indices[positions]
            ).columns, passed_filters.values[positions], earlier_filters

    embedding_type = candidates_df.schema["embedding"].dataType.simpleString()
    schema = (
        f"id long, copies long, embedding {embedding_type}, group long, earlier binary"
    )
    return map_batches(
        candidates_df.select("id", "copies", "embedding", "promising"),
        explode_filters,
        schema,
    )


def _decode_batches(
    batches: Batches, filters: CapFilters
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Ragged]]:
    """Yield size-limited batch slices with their unit vectors and the filters each vector passes."""
    for chunk in (
        batch[start : start + _ROW_BATCH_SIZE]
        for batch in batches
        for start in range(0, len(batch), _ROW_BATCH_SIZE)
    ):
        unit_vectors = l2_normalize(to_matrix(chunk["embedding"], filters.dimension))
        yield chunk, unit_vectors, filters.passed(unit_vectors)


def _split_tile_sides(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides. They are identical for a diagonal tile."""
    is_left = tile["is_left"].to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_left), np.flatnonzero(is_left == _is_diagonal_tile(tile))


def _is_diagonal_tile(tile: pa.RecordBatch) -> bool:
    return tile["tile_row"][0] == tile["tile_column"][0]


def _verify_candidates(
    tiles_df: DataFrame, dimension: int, threshold: float
) -> DataFrame:
    """Return each matched vector's neighbour count (``partners``) and minimum reachable id (``other``) per tile."""

    def verify_tiles(batches: Batches) -> Iterator[Columns]:
        for tile in iter_tiles(batches):
            src, dst = _find_tile_edges(tile, dimension, threshold)
            if len(src):
                ids = tile["id"].to_numpy()
                copy_counts = tile["copies"].to_numpy()
                degrees = np.bincount(src, copy_counts[dst], len(ids)) + np.bincount(
                    dst, copy_counts[src], len(ids)
                )
                matched_rows = np.flatnonzero(degrees)
                node_ids, roots = find_component_roots(ids[src], ids[dst])
                yield node_ids, roots, degrees[
                    matched_rows[np.argsort(ids[matched_rows])]
                ].astype(np.int64)

    return map_batches(tiles_df, verify_tiles, "id long, other long, partners long")


def _find_tile_edges(
    tile: pa.RecordBatch, dimension: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching row pairs that share no earlier filter, so each edge is counted in exactly one tile."""
    matrix = to_matrix(tile["embedding"], dimension)
    unit_vectors, (left, right) = l2_normalize(matrix), _split_tile_sides(tile)
    approx_similarities = unit_vectors[left] @ unit_vectors[right].T
    is_candidate = approx_similarities >= threshold - ROUNDING_TOLERANCE
    if _is_diagonal_tile(tile):
        is_candidate = np.triu(is_candidate, 1)
    if not is_candidate.any():
        return left[:0], right[:0]
    earlier_filters = Ragged.of_binary(tile["earlier"], "<i8")
    rows, columns = np.nonzero(
        is_candidate
        & (
            compute_intersection_sizes(
                earlier_filters.take(left), earlier_filters.take(right)
            )
            == 0
        )
    )
    is_edge = approx_similarities[rows, columns] >= threshold + ROUNDING_TOLERANCE
    is_edge[~is_edge] = (
        cosine_similarities(
            matrix, matrix, left[rows[~is_edge]], right[columns[~is_edge]]
        )
        >= threshold
    )
    return left[rows[is_edge]], right[columns[is_edge]]
