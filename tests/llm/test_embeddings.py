"""Tests for nearest-neighbour search and embedding deduplication against brute-force results."""

from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from riskloom.llm import cross_polytope, embedding_dedup, jobs, neighbours
from riskloom.llm.cap_filters import CapFilters
from riskloom.llm.cross_polytope import CrossPolytopeTables, rotate
from riskloom.llm.embedding_dedup import find_embedding_duplicate_groups
from riskloom.llm.neighbours import find_nearest_neighbours
from riskloom.llm.sign_sketches import SignSketches
from riskloom.llm.vectors import l2_normalize
from tests.comparing import assert_same_rows, records, create_table
from tests.llm.brute_force import (
    connected_components,
    cosine_similarity,
    get_valid_vectors,
)
from tests.llm.made_up import near, read_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_fast_transform_matches_hadamard_matrix():
    hadamard = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert np.allclose(rotate(np.eye(16), np.ones((1, 16))), hadamard)


def test_multiprobe_starts_at_primary_bucket_and_covers_all_buckets():
    index = CrossPolytopeTables.for_rows(300_000, 10, tables=2)
    unit_vectors = l2_normalize(
        np.random.default_rng(0).standard_normal((5, index.dimension))
    )
    probes = index.buckets(unit_vectors, index.buckets_per_table)
    assert index.buckets_per_table == 32**2
    assert (probes[:, :, :1] == index.buckets(unit_vectors)).all() and (
        probes[:, :, :9] == index.buckets(unit_vectors, 9)
    ).all()
    assert sorted(probes[0].ravel()) == list(range(2 * 32**2))


@pytest.mark.parametrize(("bucket_rows", "tile_rows"), [(256, 1_024), (0.03, 3)])
def test_neighbours_have_exact_scores_and_meet_recall_target(
    spark, corpus_dir, monkeypatch, bucket_rows, tile_rows
):
    monkeypatch.setattr(cross_polytope, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(neighbours, "TILE_ROWS", tile_rows)
    vectors = get_valid_vectors(read_rows(corpus_dir, "embeddings"))
    result = records(jobs.cross_polytope_neighbours(spark, corpus_dir).orderBy("rank"))
    hits = []
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert len(result) == 5 * len(query_ids)
    for query_id in query_ids:
        scores = {
            vec_id: cosine_similarity(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        ranked_ids = sorted(
            scores, key=lambda vec_id: (-round(scores[vec_id], 12), vec_id)
        )
        neighbour_rows = [row for row in result if row["query_id"] == query_id]
        assert [row["rank"] for row in neighbour_rows] == [1, 2, 3, 4, 5]
        assert neighbour_rows == sorted(
            neighbour_rows, key=lambda row: (-row["score"], row["vec_id"])
        )
        assert all(
            row["score"] == pytest.approx(scores[row["vec_id"]], abs=1e-14)
            for row in neighbour_rows
        )
        hits += [row["vec_id"] in ranked_ids[:5] for row in neighbour_rows]
    assert np.mean(hits) >= 0.95


def test_returns_all_neighbours_when_fewer_than_k_and_breaks_ties_by_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [1e300]),
        (2, [2.0]),
        (2, [2.0]),
        (2, [0.0, 1.0]),
        (4, [-1e-300, 0.0]),
        (None, [1.0]),
    ]
    vectors_df = create_table(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS group"
    )
    result_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 0"), vectors_df, k=5
    ).orderBy("rank")
    assert list(map(tuple, result_df.collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, -1.0),
    ]
    assert (
        find_nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0), k=5).count()
        == 0
    )


def test_list_decoding_finds_all_matching_filters():
    filters = CapFilters.for_recall(5_000, 20, 0.95, 0.9)
    directions = np.array(
        [sum(subwords) for code in filters.words for subwords in product(*code)]
    )
    unit_vectors = l2_normalize(
        np.random.default_rng(1).standard_normal((50, filters.dimension))
    )
    assert np.allclose(np.linalg.norm(directions, axis=1), 1)
    expected = [
        np.flatnonzero(directions @ vector >= filters.height).tolist()
        for vector in unit_vectors
    ]
    assert [
        filter_ids.tolist() for filter_ids in filters.passed(unit_vectors)
    ] == expected


@pytest.mark.parametrize("rows", [1_000, 10**8])
def test_pairs_at_similarity_threshold_share_a_filter(rows):
    filters = CapFilters.for_recall(rows, 60, 0.95, 0.99)
    rng = np.random.default_rng(2)
    left = l2_normalize(rng.standard_normal((1_000, filters.dimension)) + 1)
    right = np.array([near(vector, 0.95, rng) for vector in left])
    assert (
        np.mean(
            [
                bool(set(a) & set(b))
                for a, b in zip(filters.passed(left), filters.passed(right))
            ]
        )
        > 0.975
    )


@pytest.mark.parametrize("tile_rows", [512, 7])
def test_duplicate_groups_match_brute_force(spark, corpus_dir, monkeypatch, tile_rows):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile_rows)
    rows = read_rows(corpus_dir, "embeddings")
    vectors = get_valid_vectors(rows)
    edges = [
        (a, b)
        for a, b in combinations(vectors, 2)
        if cosine_similarity(vectors[a], vectors[b]) >= 0.95
    ]
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        {
            "vec_id": vec_id,
            "n_links": degrees[vec_id],
            "component_id": component_id,
            "kept": vec_id == component_id,
        }
        for vec_id, component_id in connected_components(
            (row["vec_id"] for row in rows), edges
        ).items()
    ]
    assert_same_rows(jobs.cap_filter_near_dedup(spark, corpus_dir), expected)


def test_duplicate_groups_handle_repeated_ids_null_ids_and_empty_input(spark):
    rows = [
        (1, [1.0]),
        (1, [1.0]),
        (1, None),
        (2, [1e300, 1.0]),
        (3, [-1.0]),
        (None, [1.0]),
    ]
    vectors_df = create_table(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS n_links"
    )
    result = sorted(map(tuple, find_embedding_duplicate_groups(vectors_df).collect()))
    assert result == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert find_embedding_duplicate_groups(vectors_df.limit(0)).count() == 0


def test_sketches_keep_pairs_at_threshold_and_reject_unrelated_pairs():
    vectors, orthogonal = (
        l2_normalize(sample)
        for sample in np.random.default_rng(5).standard_normal((2, 1_000, 48))
    )
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    sketches = SignSketches.for_recall(48, 0.95, 0.99999)
    is_candidate = sketches.near(
        sketches.of(vectors),
        sketches.of(0.95 * vectors + (1 - 0.95**2) ** 0.5 * orthogonal),
    )
    assert is_candidate.diagonal().all()
    assert is_candidate.sum() - len(vectors) < 1e-4 * is_candidate.size
