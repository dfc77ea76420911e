"""Tests for language identification: held-out accuracy, codeword error correction and ambiguity detection."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import jobs
from riskloom.llm.language import (
    build_codewords,
    fit_language_model,
    identify_languages,
)
from riskloom.llm.tables import read_table
from tests.comparing import collect_expr, records, create_table
from tests.llm.made_up import read_rows


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_language_model(
        read_table(spark, small_dir, "documents"), documents_per_language=15
    )


@pytest.fixture(scope="module")
def samples(medium_dir) -> dict[str, str]:
    rows = read_rows(medium_dir, "documents")[500:]
    prefixes = {
        lang: [row["text"][:300] for row in rows if row["lang"] == lang]
        for lang in ("de", "en", "fr")
    }
    return {lang: " ".join(texts)[:6000] for lang, texts in prefixes.items()}


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    docs_by_id = {row["doc_id"]: row for row in read_rows(corpus_dir, "documents")}
    result = records(jobs.codeword_languages(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in result) == sorted(docs_by_id)
    for row in result:
        has_letter = any(map(str.isalpha, docs_by_id[row["doc_id"]]["text"] or ""))
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["lang_pred"] in (
            ("de", "en", "es", "fr") if has_letter else ("und",)
        )
        assert 0 <= row["score"] <= has_letter
    eval_rows = [
        row for row in result if row["held_out"] and docs_by_id[row["doc_id"]]["lang"]
    ]
    assert (
        np.mean(
            [row["lang_pred"] == docs_by_id[row["doc_id"]]["lang"] for row in eval_rows]
        )
        > 0.97
    )
    assert np.mean([row["ambiguous"] for row in eval_rows]) < 0.03


def test_corrects_single_bit_error(model, samples):
    for bit in range(model.code.shape[1]):
        signs = np.where(np.arange(len(model.scale)) == bit, -1, 1)
        corrupted_model = replace(
            model, scale=model.scale * signs, shift=model.shift * signs
        )
        assert list(corrupted_model.predict(pa.array(samples.values()))[0]) == list(
            samples
        )


def test_mixed_language_text_is_ambiguous(model, samples):
    mixed_texts = [
        f"{samples['de'][:offset]} {samples['fr'][offset:]}"
        for offset in range(0, 6001, 100)
    ]
    predictions, scores, ambiguous = model.predict(pa.array(mixed_texts))
    assert (predictions[0], predictions[-1]) == ("fr", "de")
    assert (
        ambiguous[20:41].any()
        and not ambiguous[:15].any()
        and not ambiguous[-15:].any()
    )
    assert scores[ambiguous].max() < 0.6 < 0.9 < scores[0]


def test_prediction_is_independent_of_other_rows_in_batch(model, samples):
    texts = ["der", "", "  !the", samples["fr"], "é"]
    batch_losses = model.losses(pa.array(texts))
    assert np.allclose(
        batch_losses, np.vstack([model.losses(pa.array([text])) for text in texts])
    )


@pytest.mark.parametrize(("languages", "distance"), [(2, 1), (4, 4), (6, 16), (30, 15)])
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = build_codewords(languages)
    assert (
        min(
            (a != b).sum()
            for index, a in enumerate(codewords)
            for b in codewords[:index]
        )
        >= distance
    )
    assert (np.ptp(codewords, axis=0) == 2).all()


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], "und"), ([("hello", "en"), ("1", "xx"), ("hi", None)], "en")],
)
def test_handles_zero_or_one_language_and_column_name_collisions(
    spark, labels, expected
):
    model = fit_language_model(create_table(spark, labels, "text string, lang string"))
    docs_df = create_table(
        spark, [("word", "x"), ("word", "x"), (None, "y")], "text string, score string"
    )
    predictions_df = identify_languages(docs_df, model)
    assert predictions_df.columns == ["text", "score", "lang_pred", "ambiguous"]
    assert sorted(collect_expr(predictions_df, "lang_pred")) == [
        expected,
        expected,
        "und",
    ]
    assert identify_languages(docs_df.limit(0), model).count() == 0
