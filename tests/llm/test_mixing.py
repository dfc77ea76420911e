"""Tests for the mixing exponent solver and per-source token budgets."""

import numpy as np
import pytest

from riskloom.llm import jobs, mixing
from riskloom.llm.mixing import MixtureConfig, mix_sources, solve_mixing_exponent
from tests.comparing import create_table
from tests.llm.brute_force import token_ids
from tests.llm.made_up import read_rows

SIZES = np.array([100.0, 400.0, 1_600.0])
ONE_EACH = np.ones(3)
SQRT_WEIGHTS = np.array([1, 2, 4]) / 7


@pytest.mark.parametrize(
    ("goal", "exponent"),
    [
        (
            MixtureConfig(entropy=-SQRT_WEIGHTS @ np.log2(SQRT_WEIGHTS), max_epochs=10),
            0.5,
        ),
        (MixtureConfig(evenness=1, max_epochs=3), 0.5),
        (MixtureConfig(entropy=5, budget=300), 0),
        (MixtureConfig(evenness=0), 1),
    ],
)
def test_exponent_meets_entropy_target_or_epoch_limit(goal, exponent):
    assert solve_mixing_exponent(SIZES, ONE_EACH, goal) == pytest.approx(
        exponent, abs=1e-6
    )


def test_rejects_budget_exceeding_epoch_limit():
    with pytest.raises(ValueError, match="epochs"):
        solve_mixing_exponent(SIZES, ONE_EACH, MixtureConfig(budget=5_000))


def test_sources_meet_token_budgets_and_reshuffle_each_epoch(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 50)
    source_expr = "CASE WHEN id < 100 THEN NULL WHEN id < 500 THEN 'middle' ELSE 'hot' END AS source"
    colliding_cols = ("'x' AS block", "0 AS epoch")
    docs_df = spark.range(2_100).selectExpr(
        "id AS doc_id", source_expr, "1 + id % 10 AS n_tokens", *colliding_cols
    )
    mixture_pdf = (
        mix_sources(docs_df, MixtureConfig(evenness=1, max_epochs=3))
        .toPandas()
        .fillna("none")
    )
    assert set(mixture_pdf.block) == {"x"} and mixture_pdf.progress.between(0, 1).all()
    for source, weight, repeat_counts in zip(
        ("none", "middle", "hot"), SQRT_WEIGHTS, ({3}, {1, 2}, {1})
    ):
        source_pdf = mixture_pdf[mixture_pdf.source == source].sort_values(
            "source_offset"
        )
        assert source_pdf.n_tokens.sum() == pytest.approx(weight * 11_550, abs=5)
        assert list(source_pdf.source_offset) == list(
            source_pdf.n_tokens.cumsum() - source_pdf.n_tokens
        )
        assert set(source_pdf.doc_id.value_counts()) == repeat_counts
    epoch_orders = (
        mixture_pdf[mixture_pdf.source == "none"]
        .sort_values("source_offset")
        .groupby("epoch")
        .doc_id.apply(tuple)
    )
    assert epoch_orders.nunique() == 3

    repartitioned_pdf = mix_sources(
        docs_df.repartition(5), MixtureConfig(evenness=1, max_epochs=3)
    ).toPandas()
    assert sorted(
        zip(repartitioned_pdf.doc_id, repartitioned_pdf.source_offset)
    ) == sorted(zip(mixture_pdf.doc_id, mixture_pdf.source_offset))


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(None, "a", 5), (1, "a", 5), (1, "a", 5), (2, "a", None), (3, "b", 0)]
    docs_df = create_table(spark, rows, "doc_id long, source string, n_tokens long")
    mixture_rows = mix_sources(docs_df).collect()
    assert sorted(row.source_offset for row in mixture_rows) == [0, 5, 10]
    assert sorted(row.doc_id or 0 for row in mixture_rows) == [0, 1, 1]
    assert mix_sources(docs_df.limit(0)).count() == 0


def test_job_uses_tokenizer_counts_and_rebalances_sources(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents")
    token_counts = {
        row["doc_id"]: len(token_ids(row["text"], *jobs.TRAINING_VOCABULARY))
        for row in rows
    }
    mixture_pdf = jobs.temperature_mixture(spark, corpus_dir).toPandas()
    assert list(mixture_pdf.n_tokens) == [
        token_counts[doc_id] for doc_id in mixture_pdf.doc_id
    ]
    assert mixture_pdf.doc_id.value_counts().max() == 2
    assert mixture_pdf.groupby(
        "source", dropna=False
    ).weight.first().sum() == pytest.approx(1)
