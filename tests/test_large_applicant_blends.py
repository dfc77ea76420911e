"""Tests that blending keeps partition sizes bounded, even when one applicant has a very large number of scores."""

from riskloom.operators import partitioning
from riskloom.plans.ensembles import blend_new_applications
from tests.comparing import collect_expr


def test_blend_partition_size_is_bounded_with_hot_applicant(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 500)
    spark.range(8_000).selectExpr(
        "least(id DIV 2, 2999) AS customer_id",
        "string(id % 2) AS model_key",
        "'new' AS split_name",
        "int(NULL) AS fold",
        "IF(id BETWEEN 5998 AND 7997, 0.5D, id % 2) AS score",
        "timestamp_seconds(id) AS scored_at",
    ).write.parquet(str(tmp_path / "model_scores.parquet"))
    store.write_document(
        "ensemble/weights",
        [{"model_key": "0", "weight": 0.25}, {"model_key": "1", "weight": 0.75}],
    )
    blended_df = blend_new_applications(spark, str(tmp_path), store.root)
    assert (
        max(
            collect_expr(
                blended_df.selectExpr("input_file_name() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        < 250
    )
    assert (
        collect_expr(blended_df, "model_count = 2 AND default_probability = 0.75")
        == [True] * 3_000
    )
