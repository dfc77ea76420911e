"""Streaming jobs that incrementally maintain the latest model scores and their blend."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.ensemble.blending import equal_blend
from riskloom.ensemble.score_log import latest_scores
from riskloom.operators.frames import get_latest_rows
from riskloom.operators.metrics import prediction_expr
from riskloom.sources.catalog import MODEL_SCORES
from riskloom.storage.incremental import UpsertTable
from riskloom.storage.scratch import materialize
from riskloom.storage.store import Store
from riskloom.streaming.runner import run_stream

_BLEND_KEY = ["customer_id", "split_name"]


def stream_score_store(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each customer's latest score per model and split, and return the resulting table."""
    store = Store.for_job(spark, "stream_score_store", work_dir) / "score_store_stream"
    scores_table = UpsertTable(store / "current_scores", _BLEND_KEY, latest_scores)
    run_stream(store, data_dir, MODEL_SCORES, scores_table.upsert, files_per_batch)
    return scores_table.read().selectExpr(
        "*", f"{prediction_expr('score')} AS prediction"
    )


def stream_equal_blend(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each customer's equal-weight blend and model disagreement, and return the resulting table.

    Each micro-batch reads scores and updates blends only for the customers it contains.
    """
    store = Store.for_job(spark, "stream_equal_blend", work_dir) / "blend_stream"
    scores_table = UpsertTable(store / "current_scores", _BLEND_KEY, latest_scores)
    blends_table = UpsertTable(
        store / "blends",
        _BLEND_KEY,
        lambda df: get_latest_rows(df, _BLEND_KEY, "batch_id"),
    )

    def blend_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_table.upsert(batch_df, batch_id)
        updates_df = materialize(
            equal_blend(
                scores_table.look_up(batch_df) if batch_id > 0 else scores_table.read()
            )
        )
        blends_table.upsert(
            updates_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )

    run_stream(store, data_dir, MODEL_SCORES, blend_batch, files_per_batch)
    return blends_table.read().drop("batch_id")
