"""Jobs that evaluate and blend the models in the score log."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.ensemble import blending
from riskloom.ensemble.meta_features import meta_features, missing_scores, zero_filled
from riskloom.ensemble.model_keys import BASE_MODELS
from riskloom.ensemble.score_log import (
    IS_EVALUATED,
    current_scores,
    latest_scores,
    score_coverage,
)
from riskloom.ensemble.submission import (
    write_applicant_submission,
    write_test_submission,
)
from riskloom.operators.metrics import approximate_auc
from riskloom.operators.partitioning import aggregate_by_key
from riskloom.operators.splits import customer_labels
from riskloom.session import map_in_parallel, create_summary_table
from riskloom.sources.catalog import APPLICATIONS, MODEL_SCORES, NEW_APPLICATIONS
from riskloom.sources.readers import read_keyed_source, read_keyed_sources, read_table
from riskloom.storage.scratch import materialize, scratch_scope
from riskloom.storage.store import Store

log = logging.getLogger(__name__)

AUC_TOLERANCE = 0.002


def score_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before stacking that every model has scored every customer in each split."""
    applications_df, new_applications_df = read_keyed_sources(
        spark, data_dir, (APPLICATIONS, NEW_APPLICATIONS)
    ).values()
    return score_coverage(
        read_table(spark, data_dir, MODEL_SCORES), applications_df, new_applications_df
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, log loss and the confusion matrix for each model's out-of-fold and test scores."""
    return blending.split_metrics(*_read_scores_and_labels(spark, data_dir))


def cross_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's metrics over its cross-validation folds."""
    return blending.fold_means(*_read_scores_and_labels(spark, data_dir))


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every model's AUC to within 0.002 from a histogram of its scores."""
    scores_df, labels_df = _read_scores_and_labels(spark, data_dir)
    return approximate_auc(
        scores_df.join(labels_df, "customer_id"),
        ["model_key", "split_name"],
        AUC_TOLERANCE,
    )


@scratch_scope()
def ensemble_weights(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Weight the models by their cross-validated AUC above chance, and save the weights for scoring."""
    members = _get_weighted_members(*_materialize_scores_and_labels(spark, data_dir))
    Store.for_job(spark, "ensemble_weights", work_dir).write_document(
        "ensemble/weights", members
    )
    return create_summary_table(spark, members, blending.WEIGHTS_SCHEMA)


@scratch_scope()
def weighted_ensemble(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    equal_weights: bool = False
) -> DataFrame:
    """Blend model scores into one default probability per customer, and save it with the weights and metrics."""
    store = Store.for_job(spark, "weighted_ensemble", work_dir)
    scores_df, labels_df = _materialize_scores_and_labels(spark, data_dir)
    members = blending.weigh_members(
        blending.member_aucs(scores_df, labels_df), equally=equal_weights
    )
    return blending.store_ensemble(store / "ensemble", scores_df, labels_df, members)


def ensemble_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the weighted ensemble on the out-of-fold and test splits."""
    scores_df, labels_df = _materialize_scores_and_labels(spark, data_dir)
    blended_df = blending.blend(scores_df, _get_weighted_members(scores_df, labels_df))
    return blending.split_metrics(blending.as_model_scores(blended_df), labels_df).drop(
        "model_key"
    )


@scratch_scope()
def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models by test AUC, and report whether the ensemble outperforms the best single model."""
    scores_df, labels_df = _materialize_scores_and_labels(spark, data_dir)
    members = _get_weighted_members(scores_df, labels_df)
    report = blending.compare_models(
        scores_df, blending.blend(scores_df, members), labels_df, members
    )
    return create_summary_table(spark, report["models"], blending.COMPARISON_SCHEMA)


@scratch_scope()
def final_submission(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the held-out customers' blended probabilities as CSV, with a report that ranks all models."""
    store = Store.for_job(spark, "final_submission", work_dir)
    scores_df, labels_df = _materialize_scores_and_labels(spark, data_dir)
    members = _get_weighted_members(scores_df, labels_df)
    blended_df = materialize(blending.blend(scores_df, members))
    store.write_report(
        "final_report",
        blending.compare_models(scores_df, blended_df, labels_df, members),
    )
    return write_test_submission(store, blended_df)


def scoring_meta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build meta-features for new applicants with the full schema that the stacking models expect."""
    meta_df = materialize(
        meta_features(
            read_table(spark, data_dir, MODEL_SCORES).where("split_name = 'new'")
        )
    )
    missing_models = missing_scores(meta_df).get("new", {"absent_models": BASE_MODELS})[
        "absent_models"
    ]
    if missing_models:
        log.warning("No scores for new applicants from %s", ", ".join(missing_models))
    return zero_filled(meta_df).drop("split_name")


@scratch_scope()
def blend_new_applications(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Blend new applicants' logged scores using the saved weights, computing the weights first if missing."""
    store = Store.for_job(spark, "blend_new_applications", work_dir)
    if not store.has("ensemble/weights"):
        store.write_document(
            "ensemble/weights",
            _get_weighted_members(*_materialize_scores_and_labels(spark, data_dir)),
        )
    members = store.read_document("ensemble/weights")
    scores_df = read_table(spark, data_dir, MODEL_SCORES).where("split_name = 'new'")
    # Deduplicate and blend in one call to reuse the partitioning, which is lost once hot keys are unioned back in.
    blended_df = aggregate_by_key(
        scores_df,
        ["customer_id"],
        lambda df: blending.blend(latest_scores(df), members),
    )
    output_store = store / "scoring"
    blended_df = output_store.write_table("predictions", blended_df)
    write_applicant_submission(output_store, blended_df)
    return blended_df.drop("split_name").withColumnRenamed(
        "probability", "default_probability"
    )


def _read_scores_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scores_df = current_scores(
        read_table(spark, data_dir, MODEL_SCORES).where(IS_EVALUATED)
    ).drop("scored_at")
    return scores_df, aggregate_by_key(
        read_keyed_source(spark, data_dir, APPLICATIONS),
        ["customer_id"],
        customer_labels,
    )


def _materialize_scores_and_labels(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    """Materialize the scores and labels for jobs that use both more than once."""
    return map_in_parallel(spark, materialize, _read_scores_and_labels(spark, data_dir))


def _get_weighted_members(scores_df: DataFrame, labels_df: DataFrame) -> list[dict]:
    return blending.weigh_members(blending.member_aucs(scores_df, labels_df))
