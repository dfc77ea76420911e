"""Tests for the Chosen Path similarity join and partitioned connected components against brute-force results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import chosen_path, components, jobs, near_duplicates
from riskloom.llm.arrays import splitmix64
from riskloom.llm.chosen_path import ChosenPathForest
from riskloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from riskloom.llm.shingles import (
    compute_intersection_sizes,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from tests.comparing import assert_same_rows, records, create_table
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    read_rows,
)

DOCUMENT_SCHEMA = "doc_id long, text string"


def get_expected_groups(texts: dict[int, str | None], shingle_size: int) -> list[dict]:
    shingle_sets = {
        doc_id: brute_force.get_shingles(text, shingle_size)
        for doc_id, text in texts.items()
    }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, component_id in brute_force.connected_components(
            shingle_sets, brute_force.find_similar_pairs(shingle_sets)
        ).items()
    ]


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingle_intersection_sizes_match_brute_force(size):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b",
        "b a",
        "A\x0bB a b",
        "a a",
        "a",
        "ab",
        "É é",
        generate_text(1, 30),
    ]
    shingle_sets = compute_shingle_sets(pa.array(texts), size)
    reference_sets = [brute_force.get_shingles(text, size) for text in texts]
    assert compute_intersection_sizes(shingle_sets, shingle_sets).tolist() == [
        [len(a & b) for b in reference_sets] for a in reference_sets
    ]


def test_tree_collision_rate_matches_predicted_recall():
    word_lists = [generate_text(seed, 100).split() for seed in range(400)]
    texts = [
        " ".join(window) for words in word_lists for window in (words[:90], words[10:])
    ]
    signatures = compute_minhash_signatures(compute_shingle_sets(pa.array(texts), 1))
    forest = ChosenPathForest.for_recall(10**5, 0.8, 0.98)
    rows, nodes = forest.descend(
        signatures, np.arange(800), splitmix64(np.arange(800) // 2)
    )
    collisions = [
        bool(set(nodes[rows == row]) & set(nodes[rows == row + 1]))
        for row in range(0, 800, 2)
    ]
    assert np.mean(collisions) == pytest.approx(
        forest.recall(0.8, 1, forest.stride), abs=0.08
    )
    assert forest.recall(0.8, forest.trees, forest.stride) > 0.999


def test_job_matches_brute_force(spark, corpus_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
    assert_same_rows(
        jobs.chosen_path_near_dedup(spark, corpus_dir), get_expected_groups(texts, 2)
    )


def test_group_exceeding_leaf_and_block_size_stays_connected(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "LEAF_DOCUMENTS", 8)
    monkeypatch.setattr(
        near_duplicates, "BLOCK_SHINGLES", 20 * near_duplicates.MIN_WEIGHT
    )
    base_text = generate_text(1, 300)
    chain_words = generate_text(2, 500).split()
    similar_texts = [replace_random_words(base_text, n, 1 + n % 7) for n in range(150)]
    similar_texts += [" ".join(chain_words[n : n + 100]) for n in range(0, 400, 9)]
    texts = dict(
        zip(
            random.Random(1).sample(range(-500, 500), 400),
            similar_texts + [generate_text(n, 20) for n in range(3, 200)],
        )
    )
    assert_same_rows(
        find_near_duplicate_groups(create_table(spark, texts.items(), DOCUMENT_SCHEMA)),
        get_expected_groups(texts, 5),
    )


def test_keeps_one_row_per_group_with_null_or_repeated_ids_and_column_name_collisions(
    spark,
):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "a b c"),
        (4, None),
        (5, None),
        (None, "a b c d"),
    ]
    docs_df = create_table(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "7 AS variant", "8 AS row", "9 AS kept"
    )
    deduplicated_rows = records(drop_near_duplicates(docs_df, words_per_shingle=1))
    assert sorted(row["doc_id"] or 0 for row in deduplicated_rows) == [0, 1, 3, 4, 5]
    assert {(row["variant"], row["row"], row["kept"]) for row in deduplicated_rows} == {
        (7, 8, 9)
    }
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0


def test_connected_components_of_path_star_and_sparse_graphs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_PART", 100)
    rng = random.Random(2)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((450, leaf) for leaf in range(300, 600)),
        (2_000, 2_000),
    ]
    edges += [tuple(rng.sample(range(600, 1_000), 2)) for _ in range(200)]
    actual = components.connected_components(
        create_table(spark, edges, components.EDGE_SCHEMA)
    ).collect()
    expected = brute_force.connected_components(
        {node for a, b in edges if a != b for node in (a, b)}, edges[:599] + edges[600:]
    )
    assert sorted(map(tuple, actual)) == sorted(expected.items())
