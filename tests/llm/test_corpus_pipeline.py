"""Tests for the output of each corpus pipeline stage, including edge-case and empty inputs."""

from collections import Counter

import pytest

import corpus_pipeline
from riskloom.llm.jobs import TRAINING_VOCABULARY
from riskloom.llm.tables import read_table, stored
from tests.comparing import records, create_table
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, read_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def results(spark, corpus_dir) -> dict[str, list[dict]]:
    docs_df = read_table(spark, corpus_dir, "documents")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, corpus_dir))
        rows_by_stage[name] = records(docs_df)
    return rows_by_stage


def get_texts_by_id(rows: list[dict]) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in rows}


def test_language_id_drops_only_documents_without_clear_language(results, corpus_dir):
    lang_by_id = {row["doc_id"]: row["lang"] for row in results["language_id"]}
    labelled_rows = [row for row in read_rows(corpus_dir, "documents") if row["lang"]]
    assert sum(
        lang_by_id.get(row["doc_id"]) == row["lang"] for row in labelled_rows
    ) >= 0.98 * len(labelled_rows)
    assert all(any(map(str.isalpha, row["text"])) for row in results["language_id"])


def test_near_dedup_keeps_lowest_id_per_group(results):
    shingle_sets = {
        doc_id: brute_force.get_shingles(text, 5)
        for doc_id, text in get_texts_by_id(results["language_id"]).items()
    }
    expected_ids = set(
        brute_force.connected_components(
            shingle_sets, brute_force.find_similar_pairs(shingle_sets)
        ).values()
    )
    assert (
        sorted(row["doc_id"] for row in results["near_dedup"])
        == sorted(expected_ids)
        != sorted(shingle_sets)
    )


def test_suffix_array_dedup_removes_repeats_at_character_boundaries(results):
    input_texts = {
        doc_id: text.encode()
        for doc_id, text in get_texts_by_id(results["near_dedup"]).items()
    }
    output_texts = get_texts_by_id(results["suffix_array_dedup"])
    for doc_id, runs in brute_force.find_repeated_runs(input_texts, 50).items():
        expected_bytes = brute_force.remove_runs(input_texts[doc_id], runs)
        if expected_bytes.strip():
            assert (
                0
                <= len(output_texts[doc_id].encode()) - len(expected_bytes)
                <= 6 * len(runs)
            )
    assert all(
        row["n_chars"] == len(row["text"]) > 0 for row in results["suffix_array_dedup"]
    )


def test_packing_includes_every_mixture_sample(results):
    assert (
        get_texts_by_id(results["source_mixing"]).items()
        <= get_texts_by_id(results["suffix_array_dedup"]).items()
    )
    expected_counts = Counter()
    packed_counts = Counter()
    for row in results["source_mixing"]:
        expected_counts[row["doc_id"]] += len(
            brute_force.token_ids(row["text"], *TRAINING_VOCABULARY)
        )
    for piece in results["packing"]:
        packed_counts[piece["doc_id"]] += len(piece["ids"]) // 4
    assert packed_counts == expected_counts and len(results["source_mixing"]) > len(
        expected_counts
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, corpus_dir, name, stage
):
    rows = [
        (doc_id or None, text, None, None, None)
        for doc_id, text in enumerate(["no id", *EDGE_CASE_TEXTS])
    ] * 2
    docs_df = create_table(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS kept", "2 AS score", "3 AS n_tokens", "4 AS ids"
    )
    result_df = stage(spark, docs_df, corpus_dir)
    assert (
        name == "packing" or result_df.dtypes == create_table(spark, [], SCHEMA).dtypes
    )
    assert None in {row["doc_id"] for row in records(result_df)}


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
