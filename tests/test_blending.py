"""Tests for ensemble weights, blending and meta-features with weak, incomplete or missing models."""

from datetime import UTC, datetime

import pytest
from riskloom.plans import ensembles
from riskloom.sources.catalog import MODEL_SCORES
from tests.comparing import create_table


def create_score_log(spark, rows):
    timestamped_rows = [
        (*row, datetime(2025, 4, 1, hour, tzinfo=UTC)) for hour, row in enumerate(rows)
    ]
    return create_table(spark, timestamped_rows, MODEL_SCORES.schema)


@pytest.fixture
def labels(spark):
    return create_table(spark, [(1, 0), (2, 1)], "customer_id long, default_label long")


def test_rerun_overwrites_submission(spark, small_dir, store):
    first_count, second_count = (
        ensembles.final_submission(spark, small_dir, store.root).count()
        for _ in range(2)
    )
    assert first_count == second_count == store.read_table("submission").count()
    assert (
        spark.read.text(store.path("submission")).first().value
        == "customer_id,default_probability"
    )
    assert store.read_document("final_report")["models"][-1]["best_model"]
