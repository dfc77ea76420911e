"""Tests for cleaning and feature engineering edge cases not covered by the sample tables."""

import random

import numpy as np
import pandas as pd
import pytest

from riskloom.features import employment_length, lending, peers, sets
from riskloom.features.cleaning import merge_sources
from riskloom.features.derive import add_features
from riskloom.features.employment_length import (
    EmploymentLengthFill,
    fill_employment_length,
)
from riskloom.features.population import RANK_COLUMNS, compute_training_statistics
from riskloom.plans import features as jobs
from tests.comparing import collect_expr, records, create_table

EMPLOYMENT_LENGTH_SCHEMA = "id long, employment_type string, employment_length double"


@pytest.mark.parametrize("histogram_cells", [0, 20_000])
def test_imputes_employment_length_with_type_median_then_overall_median(
    spark, monkeypatch, histogram_cells
):
    monkeypatch.setattr(employment_length, "MAX_HISTOGRAM_CELLS", histogram_cells)
    rng = random.Random(2)
    pairs = [
        (employment_type, rng.uniform(0, max_length))
        for employment_type, max_length in [("a", 5), ("b", 40), (None, 9)] * 40
    ]
    pairs += [("b", None)] * 60 + [("a", None), ("unknown", None), (None, None)]
    df = create_table(
        spark,
        [(row_id, *pair) for row_id, pair in enumerate(pairs)],
        EMPLOYMENT_LENGTH_SCHEMA,
    )
    pandas_df = pd.DataFrame(pairs, columns=["kind", "length"])
    imputed_by_type = pandas_df.length.fillna(
        pandas_df.groupby("kind").length.transform("median")
    )
    imputed = collect_expr(
        fill_employment_length(df).orderBy("id"), "employment_length"
    )
    assert imputed == pytest.approx(
        imputed_by_type.fillna(imputed_by_type.median()).tolist()
    )


@pytest.mark.parametrize("histogram_cells", [0, 20_000])
@pytest.mark.parametrize(("known", "expected"), [(100, None), (101, 3.0)])
def test_employment_length_imputation_requires_enough_non_null_values(
    spark, store, monkeypatch, histogram_cells, known, expected
):
    monkeypatch.setattr(employment_length, "MAX_HISTOGRAM_CELLS", histogram_cells)
    EmploymentLengthFill.fit(
        create_table(spark, [(1, "a", 3.0)] * known, EMPLOYMENT_LENGTH_SCHEMA)
    ).save(store)
    imputed_df = EmploymentLengthFill.load(store).apply(
        create_table(spark, [(2, "a", None)], EMPLOYMENT_LENGTH_SCHEMA)
    )
    assert collect_expr(imputed_df, "employment_length") == [expected]


def test_colliding_columns_are_suffixed_with_source_name(spark):
    applications_df = create_table(
        spark,
        [(1, "web"), (2, "web"), (None, "web")],
        "customer_id long, channel string",
    )
    loans_df = create_table(
        spark, [(1, "desk"), (None, "desk")], "customer_id long, channel string"
    )
    assert records(
        merge_sources(applications_df, {"loans": loans_df}, "left").orderBy(
            "customer_id"
        )
    ) == [
        {"customer_id": 1, "channel": "web", "channel_loans": "desk"},
        {"customer_id": 2, "channel": "web", "channel_loans": None},
    ]


def test_bin_upper_bounds_are_inclusive(spark):
    expected = {
        -1: None,
        0: None,
        1: "poor",
        580: "poor",
        581: "fair",
        850: "excellent",
        851: None,
        None: None,
    }
    binned_df = add_features(
        create_table(spark, zip(expected), "credit_score long"), lending.BASE
    )
    assert dict(binned_df.collect()) == expected


def test_skips_features_with_missing_input_columns(spark):
    df = create_table(
        spark,
        [(1, 300, 2), (2, 575, None)],
        "customer_id long, credit_score long, has_mobile_app long",
    )
    features_df = add_features(df, sets.V1_PLUS).orderBy("customer_id")
    assert features_df.columns[3:] == [
        "credit_score_bin",
        "engagement_score",
        "credit_score_rank_pct",
        "credit_score_zscore",
        "credit_score_quartile",
        "credit_score_squared",
        "composite_risk_score",
    ]
    assert collect_expr(features_df, "engagement_score") == [2, 0]
    assert collect_expr(features_df, "composite_risk_score") == [100, 50]


def test_state_zscores_are_zero_without_variance(spark, either_size):
    pairs = [("one", 5), ("same", 5), ("same", 5), ("same", None), (None, 5), (None, 9)]
    pairs += [("varied", 1), ("varied", 2), ("varied", 3), ("varied", None)]
    df = create_table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "id long, state string, credit_score long",
    )
    zscores = collect_expr(
        add_features(df, peers.PEER_ZSCORES).orderBy("id"), "credit_score_state_zscore"
    )
    assert zscores == [0, 0, 0, 0, 0, 0, -1, 0, 1, None]


def test_model_features_use_training_statistics_for_zscores_and_batch_for_ranks(spark):
    schema = "customer_id long, credit_score long, loan_amount double"
    training_df = create_table(
        spark, [(1, 500, 0.1), (2, 600, 0.1), (3, 700, 0.1)], schema
    )
    features = sets.get_model_features(
        "v1", records(compute_training_statistics(training_df))
    )
    row = add_features(create_table(spark, [(4, 400, 9.0)], schema), features).first()
    assert (
        row.credit_score_zscore,
        row.loan_amount_zscore,
        row.credit_score_rank_pct,
    ) == (-2, None, 1)


def test_approximate_ranks_match_pandas_for_all_rank_columns(spark, awkward_dir):
    result = jobs.approx_percentile_ranks(spark, awkward_dir).toPandas()
    for name in RANK_COLUMNS:
        np.testing.assert_allclose(
            result[f"{name}_rank_pct"], result[name].rank(pct=True), atol=0.003
        )


@pytest.mark.parametrize(
    ("job", "width"),
    [
        (jobs.feature_set_v1, 107),
        (jobs.feature_set_v1_plus, 159),
        (jobs.feature_set_v2, 181),
        (jobs.feature_set_v3, 72),
    ],
)
def test_feature_sets_are_stored_with_all_rows_and_columns(
    spark, small_dir, store, job, width
):
    result_df = job(spark, small_dir, store.root)
    stored_df = store.read_table(job.__name__)
    assert (len(stored_df.columns), stored_df.count()) == (width, result_df.count())
