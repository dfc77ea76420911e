"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH and exact reranking."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, xxhash64

from riskloom.llm.arrays import concat_ranges, find_runs
from riskloom.llm.cross_polytope import TABLES, CrossPolytopeTables
from riskloom.llm.tables import repartition_if_small, stored
from riskloom.llm.tasks import Batches, Columns, map_batches
from riskloom.llm.tiles import iter_tiles, build_cross_join_tiles
from riskloom.llm.vectors import (
    ROUNDING_TOLERANCE,
    cosine_similarities,
    get_count_and_dimension,
    is_valid_vector,
    to_matrix,
    l2_normalize,
)

RECALL = 0.97
TUNING_QUERIES = 256
TILE_ROWS = 1_024

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_MAX_COSTS_PER_BATCH = 1 << 18


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float = RECALL,
    tables: int = TABLES,
    tuning_queries: int = TUNING_QUERIES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k`` vectors by cosine similarity.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored, and a query never matches its own id.
    Every row is indexed, and every row in a probed bucket is scored exactly, in tiles of bounded size. The probe count
    is the smallest that achieves ``recall`` against brute-force search on a sample of up to ``tuning_queries`` queries.
    Queries with fewer than ``k`` results are retried with more probes until they have ``k`` or all buckets are probed.

    Ties go to the smaller id. Rows are skipped if their id is null or their vector is null, zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate ids are counted once, with their best score,
    and empty input produces empty output.
    """
    queries = stored(_filter_valid_vectors(queries))
    vectors = stored(_filter_valid_vectors(repartition_if_small(vectors)))
    count, dimension = get_count_and_dimension(vectors)
    index = CrossPolytopeTables.for_rows(
        count, max(dimension, get_count_and_dimension(queries)[1]), tables
    )
    probes = tune_probe_count(
        index, queries.orderBy(xxhash64("id")).limit(tuning_queries), vectors, k, recall
    )
    vector_buckets = _assign_buckets(vectors, index, 1)
    results = stored(
        _ranked(
            _find_candidates(
                _assign_buckets(queries, index, probes), vector_buckets, index, k
            ),
            k,
        )
    )
    while probes < index.buckets_per_table:
        completed_ids = results.where(col("rank") == k).select(
            col("query_id").alias("id")
        )
        pending_queries = queries.join(completed_ids, "id", "left_anti")
        if pending_queries.isEmpty():
            break
        probes = min(16 * probes, index.buckets_per_table)
        new_candidates = _find_candidates(
            _assign_buckets(pending_queries, index, probes), vector_buckets, index, k
        )
        results = stored(_ranked(new_candidates.unionByName(results.drop("rank")), k))
    return results


def tune_probe_count(
    index: CrossPolytopeTables,
    sample: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float,
) -> int:
    """Return the minimum number of probes per table that achieves ``recall`` on a bounded ``sample`` of queries."""
    queries, neighbours = _find_exact_neighbours(sample, vectors, index.dimension, k)
    if not len(queries):
        return 1
    neighbour_buckets, probes = index.buckets(neighbours), 1
    while True:
        probes = min(4 * probes, index.buckets_per_table)
        batch_size = _get_batch_size(index, probes)
        chunks = (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        )
        hits = (
            (index.buckets(queries[chunk], probes) == neighbour_buckets[chunk]).any(
                axis=1
            )
            for chunk in chunks
        )
        meets_recall = sum(
            np.maximum.accumulate(hit, axis=1).sum(axis=0) for hit in hits
        ) >= recall * len(queries)
        if meets_recall.any() or probes == index.buckets_per_table:
            return int(meets_recall.argmax()) + 1 if meets_recall.any() else probes


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    valid_rows = rows.where(col("vec_id").isNotNull() & is_valid_vector())
    return valid_rows.select(col("vec_id").cast("long").alias("id"), "embedding")


def _find_exact_neighbours(
    sample: DataFrame, vectors: DataFrame, dimension: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two row-aligned matrices of unit vectors, pairing each sampled query with its exact ``k`` neighbours."""
    query_table = sample.toArrow()
    if not len(query_table):
        return np.empty((2, 0, dimension))
    query_ids = query_table["id"].to_numpy()
    query_matrix = to_matrix(query_table["embedding"].combine_chunks(), dimension)

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        running_top_k = None
        for batch in batches:
            candidates = (
                batch
                if running_top_k is None
                else pa.concat_batches([running_top_k, batch])
            )
            candidate_matrix = to_matrix(candidates["embedding"], dimension)
            rows, columns, scores = _top_k_by_cosine(
                query_ids,
                query_matrix,
                candidates["id"].to_numpy(),
                candidate_matrix,
                k,
            )
            running_top_k = candidates.take(np.unique(columns))
        if running_top_k is not None:
            yield rows, candidates["id"].take(columns), scores, candidates[
                "embedding"
            ].take(columns)

    partition_top_k = map_batches(
        vectors, scan_partition, f"{_CANDIDATE_SCHEMA}, embedding array<double>"
    )
    nearest = _keep_top_k(partition_top_k, k).select("query_id", "embedding").toArrow()
    neighbours = to_matrix(nearest["embedding"].combine_chunks(), dimension)
    return l2_normalize(query_matrix[nearest["query_id"].to_numpy()]), l2_normalize(
        neighbours
    )


def _assign_buckets(
    rows: DataFrame, index: CrossPolytopeTables, probes: int
) -> DataFrame:
    batch_size = _get_batch_size(index, probes)

    def compute_buckets(batches: Batches) -> Iterator[Columns]:
        for chunk in (
            batch[start : start + batch_size]
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            buckets = index.buckets(
                l2_normalize(to_matrix(chunk["embedding"], index.dimension)), probes
            )
            yield chunk["id"], chunk["embedding"], list(buckets.reshape(len(chunk), -1))

    schema = f"id long, embedding {rows.schema['embedding'].dataType.simpleString()}, buckets array<long>"
    return map_batches(rows, compute_buckets, schema).select(
        "id", "embedding", explode("buckets").alias("group")
    )


def _get_batch_size(index: CrossPolytopeTables, probes: int) -> int:
    return max(1, _MAX_COSTS_PER_BATCH // (probes * 2 * index.dimension))


def _find_candidates(
    query_buckets: DataFrame,
    vector_buckets: DataFrame,
    index: CrossPolytopeTables,
    k: int,
) -> DataFrame:
    def rerank(batches: Batches) -> Iterator[Columns]:
        for tile in iter_tiles(batches):
            is_query = tile["is_left"].to_numpy(zero_copy_only=False)
            ids = tile["id"].to_numpy()
            if is_query.any() and not is_query.all():
                matrix = to_matrix(tile["embedding"], index.dimension)
                rows, columns, scores = _top_k_by_cosine(
                    ids[is_query],
                    matrix[is_query],
                    ids[~is_query],
                    matrix[~is_query],
                    k,
                )
                yield ids[is_query][rows], ids[~is_query][columns], scores

    return map_batches(
        build_cross_join_tiles(query_buckets, vector_buckets, lit(1), TILE_ROWS),
        rerank,
        _CANDIDATE_SCHEMA,
    )


def _top_k_by_cosine(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and exact cosine similarities for each query's ``k`` nearest distinct ids."""
    approx_scores = l2_normalize(queries) @ l2_normalize(vectors).T
    approx_scores[query_ids[:, None] == ids] = -np.inf
    id_order = np.argsort(ids)
    id_starts, _ = find_runs(ids[id_order])
    best_per_id = (
        approx_scores
        if len(id_starts) == len(ids)
        else np.maximum.reduceat(approx_scores[:, id_order], id_starts, axis=1)
    )
    kth_index = max(len(id_starts) - k, 0)
    cutoff = (
        np.maximum(np.partition(best_per_id, kth_index, axis=1)[:, kth_index], -1)
        - ROUNDING_TOLERANCE
    )
    rows, columns = np.nonzero(approx_scores >= cutoff[:, None])
    scores = cosine_similarities(queries, vectors, rows, columns)

    order = np.lexsort((-scores, ids[columns], rows))
    order = order[find_runs(rows[order], ids[columns[order]])[0]]
    order = order[np.lexsort((-scores[order], rows[order]))]
    starts, sizes = find_runs(rows[order])
    order = order[concat_ranges(starts, np.minimum(sizes, k))]
    return rows[order], columns[order], scores[order]


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return _keep_top_k(deduplicated, k).select("query_id", "rank", "vec_id", "score")


def _keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(col("rank") <= k)
