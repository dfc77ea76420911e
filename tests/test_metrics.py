"""Tests that classification metrics match their definitions, using pairwise AUC as a reference."""

import math
import random

import numpy as np
import pytest

from riskloom.operators.metrics import (
    approximate_auc,
    classification_metrics,
    mean_over_folds,
)
from riskloom.plans.ensembles import approx_model_auc
from tests.comparing import create_table

SCHEMA = "name string, default_label long, score double"


def pairwise_auc(rows, name):
    positives, negatives = (
        np.array([s for n, y, s in rows if (n, y) == (name, label)]) for label in (1, 0)
    )
    return np.mean((np.sign(positives[:, None] - negatives[None, :]) + 1) / 2)


@pytest.fixture(scope="module")
def hard_scores():
    rng = random.Random(5)
    transforms = {
        "spread": lambda score: score,
        "tied": lambda score: round(score, 1),
        "near_zero": lambda score: score**40 * 1e-9,
        "in_one_band": lambda score: 0.3 + score * 1e-9,
        "constant": lambda score: 0.5,
    }
    labels = [int(rng.random() < 0.2) for _ in range(800)]
    scores = [
        min(1.0, max(0.0, rng.gauss(0.3 + 0.3 * label, 0.25))) for label in labels
    ]
    return [
        (name, label, func(score))
        for name, func in transforms.items()
        for label, score in zip(labels, scores)
    ]


def test_auc_is_exact(spark, hard_scores, either_size):
    for row in classification_metrics(
        create_table(spark, hard_scores, SCHEMA), ["name"]
    ).collect():
        assert row.auc_roc == pytest.approx(
            pairwise_auc(hard_scores, row.name), abs=1e-12
        )


def test_approximate_auc_is_within_tolerance_for_clustered_scores(spark, hard_scores):
    estimates = approximate_auc(
        create_table(spark, [*hard_scores, ("lone", 1, 0.2)], SCHEMA), ["name"], 0.002
    )
    expected = {
        name: pairwise_auc(hard_scores, name) for name, _, _ in hard_scores[::800]
    } | {"lone": None}
    assert estimates.count() == len(expected)
    assert {row.name: row.approx_auc for row in estimates.collect()} == pytest.approx(
        expected, abs=0.002
    )


def test_threshold_clipping_and_division_by_zero(spark):
    rows = [("a", 1, 0.5), ("a", 1, 0.0), ("a", 0, 1.0), ("a", 0, 0.25), ("b", 0, 0.25)]
    metrics_df = classification_metrics(create_table(spark, rows, SCHEMA), ["name"])
    mixed, negative = metrics_df.orderBy("name").collect()
    assert (mixed.tn, mixed.fp, mixed.fn, mixed.tp, mixed.f1) == (1, 1, 1, 1, 0.5)
    assert mixed.log_loss == pytest.approx((105 * math.log(2) - math.log(0.75)) / 4)
    assert (negative.auc_roc, negative.precision, negative.recall, negative.f1) == (
        None,
        0,
        0,
        0,
    )
    means = mean_over_folds(metrics_df, []).first()
    assert (means.fold_count, means.auc_roc, means.accuracy) == (2, 0.25, 0.75)
