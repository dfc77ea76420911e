"""Build and save encoded feature matrices from the raw sources, using one shared data split."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.cleaning import merged_customers, impute_missing_values
from riskloom.features.derive import (
    Features,
    add_features,
    is_row_wise,
    select_features,
)
from riskloom.features.population import compute_training_statistics
from riskloom.features.sets import FEATURE_SETS, get_model_features
from riskloom.operators.audit import most_missing
from riskloom.operators.frames import aggregate
from riskloom.operators.joins import join_lookup
from riskloom.operators.relative import with_row_ids
from riskloom.operators.splits import (
    SPLIT_COLUMNS,
    TEST_FRACTION,
    assign_stratified_split,
    get_complete_customer_labels,
)
from riskloom.preprocessing.matrix import FeatureMatrix
from riskloom.preprocessing.preprocessor import (
    Preprocessor,
    get_candidate_columns,
    get_numeric_columns,
)
from riskloom.session import map_in_parallel, run_in_parallel, collect_summary_records
from riskloom.sources.catalog import LABEL
from riskloom.sources.readers import read_keyed_sources, get_source_fingerprints
from riskloom.storage.scratch import materialize, scratch_scope
from riskloom.storage.store import Store

log = logging.getLogger(__name__)

IS_TRAINING = "split_name != 'test'"
MATRIX_KEYS = ("customer_id", LABEL, *SPLIT_COLUMNS)

# Above this row count, a single feature set saturates the cluster. The sets then run sequentially, so the driver holds
# the query plans, broadcasts and threads of only one at a time.
SIDE_BY_SIDE_ROWS = 1_000_000


def split_customers(
    spark: SparkSession, data_dir: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Return the cleaned, materialized rows joined with each customer's label, split and random draw.

    These are assigned per customer, so no customer leaks across splits or folds.
    """
    labels_df = get_complete_customer_labels(read_keyed_sources(spark, data_dir))
    cleaned_df, splits_df = run_in_parallel(
        spark,
        lambda: impute_missing_values(merged_customers(spark, data_dir)),
        lambda: materialize(assign_stratified_split(labels_df, test_share)),
    )
    return materialize(
        join_lookup(
            cleaned_df.drop(LABEL), splits_df, ["customer_id"], "inner", stored=True
        )
    )


@scratch_scope()
def prepare(
    store: Store,
    data_dir: str,
    feature_sets: Iterable[str] = FEATURE_SETS,
    lists: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, dict]:
    """Save each feature set's matrix, preprocessor, training statistics and report, and return the reports.

    If ``lists`` is given, each set is restricted to its listed features. Sets that were already saved for the same
    source files and feature list are skipped.
    """
    fingerprints = get_source_fingerprints(store.spark, data_dir)
    inputs = {
        name: {
            "sources": fingerprints,
            "listed": None if lists is None else list(lists.get(name, ())),
        }
        for name in feature_sets
    }
    set_stores = {name: get_prepared_store(store, name) for name in inputs}
    stale = [
        name
        for name in inputs
        if not set_stores[name].is_current("report", inputs[name])
    ]
    if stale:
        df = split_customers(store.spark, data_dir)
        statistics, missing_summary = run_in_parallel(
            store.spark,
            lambda: collect_summary_records(
                compute_training_statistics(df.where(IS_TRAINING), quartiles=False)
            ),
            lambda: collect_summary_records(most_missing(df)),
        )

        def prepare_feature_set(name: str) -> None:
            set_store = set_stores[name]
            listed = inputs[name]["listed"]
            matrix, preprocessor = encode_by_split(
                df, get_model_features(name, statistics), listed, MATRIX_KEYS
            )
            set_store.write_document("statistics", statistics)
            preprocessor.save(set_store / "preprocessing")
            report = {
                "columns": preprocessor.columns,
                "splits": collect_summary_records(
                    _count_by_split(matrix.save(set_store))
                ),
                "most_missing_before_encoding": missing_summary,
                "inputs": inputs[name],
            }
            set_store.write_report("report", report)
            log.info("Prepared %s with %d features", name, len(matrix.feature_names))

        map_in_parallel(
            store.spark,
            prepare_feature_set,
            stale,
            threads=1 if df.count() > SIDE_BY_SIDE_ROWS else len(stale),
        )
    return {
        name: set_store.read_document("report")
        for name, set_store in set_stores.items()
    }


def get_prepared_store(store: Store, feature_set: str) -> Store:
    """Return the store that ``prepare`` writes a feature set to."""
    return store / "prepared" / feature_set


def encode_by_split(
    rows: DataFrame,
    features: Features,
    listed: Sequence[str] | None,
    keep: Sequence[str],
) -> tuple[FeatureMatrix, Preprocessor]:
    """Derive features within each split, then encode all rows with a preprocessor fitted on the training rows."""
    features = features if listed is None else select_features(features, listed)
    features_df = add_features(with_row_ids(rows), features, within=["split_name"])
    columns = get_candidate_columns(features_df)
    if listed is not None:
        if unknown := [name for name in listed if name not in columns]:
            log.warning("These listed features don't exist: %s", ", ".join(unknown))
        columns = [name for name in listed if name in columns]
    if not is_row_wise(features):
        features_df = materialize(features_df.selectExpr(*keep, *columns))
    preprocessor = Preprocessor.fit(features_df.where(IS_TRAINING), columns)
    return preprocessor.transform(features_df, keep), preprocessor


def encode_for_folds(
    spark: SparkSession, data_dir: str, features: Features | None = None
) -> tuple[FeatureMatrix, Preprocessor]:
    """Encode all customers for cross-validation, using only the numeric columns if no feature set is given.

    The encoding does not use labels, which prevents target leakage into a fold's own features.
    """
    features_df = add_features(
        split_customers(spark, data_dir, test_share=0), features or {}
    )
    if features and not is_row_wise(features):
        features_df = materialize(features_df)
    preprocessor = Preprocessor.fit(
        features_df,
        None if features else get_numeric_columns(features_df),
        use_label=False,
    )
    return preprocessor.transform(features_df, MATRIX_KEYS), preprocessor


def _count_by_split(matrix: FeatureMatrix) -> DataFrame:
    num_features = len(matrix.feature_names)
    finite_count = f"size(filter({matrix.aligned(matrix.feature_names)}, cell -> abs(cell) < double('inf')))"
    counts_df = matrix.rows.selectExpr(
        "split_name",
        LABEL,
        "customer_id",
        f"{num_features} - {finite_count} AS missing",
    )
    return aggregate(
        counts_df,
        ["split_name", LABEL],
        customer_count="count(DISTINCT customer_id)",
        row_count="count(1)",
        feature_count=f"max({num_features})",
        missing_cells="sum(missing)",
    )
