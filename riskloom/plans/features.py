"""Jobs that derive a feature group or a full feature set, with one output row per merged input row."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import lending, peers, population, sets, transforms
from riskloom.features.cleaning import (
    merge_sources,
    merged_customers,
    merged_new_applications,
    parse_numbers,
    impute_missing_values,
)
from riskloom.features.derive import (
    Features,
    add_features,
    feature_names,
    build_feature_table,
    select_input_columns,
)
from riskloom.operators.approximate_ranks import with_approximate_ranks
from riskloom.operators.relative import ROW_ID
from riskloom.sources import catalog
from riskloom.sources.readers import read_keyed_source, read_keyed_sources
from riskloom.storage.scratch import materialize, scratch_scope
from riskloom.storage.store import Store


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the time, ratio, bin and flag features shared by all feature sets."""
    return build_feature_table(merged_customers(spark, data_dir), lending.BASE)


def timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive application time and account age flags."""
    applications_df = read_keyed_source(spark, data_dir, catalog.APPLICATIONS)
    return build_feature_table(
        applications_df, lending.TIMING, keys=("row_no", "customer_id")
    )


def repayment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive repayment capacity and total loan cost features for each borrower."""
    sources = read_keyed_sources(
        spark, data_dir, (catalog.FINANCIAL_RATIOS, catalog.LOAN_DETAILS)
    )
    loans_df = merge_sources(
        sources.pop(catalog.FINANCIAL_RATIOS.name), sources, "inner"
    )
    return build_feature_table(parse_numbers(loans_df), lending.REPAYMENT)


def risk_and_stability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rule-based risk score and a stability score from 0 to 100 for each customer."""
    return _build_imputed_features(spark, data_dir, lending.RULE_SCORES)


def category_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature crosses of state with employment type and with credit score bin."""
    return build_feature_table(
        merged_customers(spark, data_dir), lending.CATEGORY_CROSSES
    )


def skew_and_polynomial_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log and root transforms to skewed amounts, and add squared and interaction terms for selected pairs."""
    return _build_imputed_features(
        spark, data_dir, transforms.SKEW_AND_POLYNOMIAL_TERMS
    )


def power_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log, square root, square and cube root of nine amount columns."""
    return build_feature_table(
        merged_customers(spark, data_dir), transforms.POWER_TRANSFORMS
    )


def percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's portfolio-wide percentile rank for fourteen metrics."""
    return build_feature_table(
        merged_customers(spark, data_dir), population.PERCENTILE_RANKS
    )


def approx_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fourteen metrics with their approximate percentile ranks, without shuffling the rows."""
    metrics_df = materialize(
        population.select_metrics(
            merged_customers(spark, data_dir), population.RANK_COLUMNS
        )
    )
    return with_approximate_ranks(
        metrics_df, {f"{name}_rank_pct": name for name in metrics_df.columns[1:]}
    )


def decile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin customers into equal-frequency deciles and into a credit score by income grid."""
    return build_feature_table(
        merged_customers(spark, data_dir), population.DECILE_BINS
    )


def advanced_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive cost-adjusted ratios, and burden and depth scores scaled to the portfolio's range."""
    return build_feature_table(merged_customers(spark, data_dir), sets.ADVANCED_RATIOS)


def population_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores, quartile labels and deviations from group medians for each customer."""
    return build_feature_table(
        merged_customers(spark, data_dir), sets.POPULATION_STATISTICS
    )


def group_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile ranks within each state and within each employment type."""
    return build_feature_table(merged_customers(spark, data_dir), peers.GROUP_RANKS)


def peer_group_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores within each state and within each employment type."""
    return build_feature_table(merged_customers(spark, data_dir), peers.PEER_ZSCORES)


def state_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add state-level statistics for six metrics, and each customer's deviation from the state average."""
    return build_feature_table(
        merged_customers(spark, data_dir), peers.STATE_STATISTICS
    )


def segment_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add summary statistics for each customer's employment type and credit score bin."""
    return build_feature_table(
        merged_customers(spark, data_dir), peers.SEGMENT_STATISTICS
    )


def loan_quintile_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin loans into quintiles by amount and add the per-quintile means."""
    return build_feature_table(merged_customers(spark, data_dir), peers.LOAN_BIN_MEANS)


@scratch_scope()
def training_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute and save the training statistics needed for z-scores and quartiles at scoring time."""
    statistics_df = population.compute_training_statistics(
        merged_customers(spark, data_dir)
    )
    return Store.for_job(spark, "training_statistics", work_dir).write_table(
        "statistics", statistics_df
    )


def zscore_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for new applicants using training statistics rather than those of their own batch."""
    statistics_df = population.compute_training_statistics(
        merged_customers(spark, data_dir), quartiles=False
    )
    zscore_features = population.build_training_zscores(statistics_df.collect())
    return build_feature_table(
        merged_new_applications(spark, data_dir), zscore_features
    )


def feature_set_v1(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the broad v1 feature set as one wide table, and return the columns that it adds."""
    features_df = _store_feature_set(
        spark, data_dir, work_dir, "feature_set_v1", sets.V1
    )
    return _select_features(features_df, feature_names(sets.V1))


def feature_set_v1_plus(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the extended v1 feature set, and return the columns that it adds to v1."""
    features_df = _store_feature_set(
        spark, data_dir, work_dir, "feature_set_v1_plus", sets.V1_PLUS
    )
    return _select_features(features_df, feature_names(sets.V1_EXTRAS))


def feature_set_v2(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the aggregate-heavy v2 feature set, and return its base, income, loan and cross features."""
    features_df = _store_feature_set(
        spark, data_dir, work_dir, "feature_set_v2", sets.V2
    )
    prefixes = ("annual_income_", "loan_amount_", "state_")
    return _select_features(
        features_df,
        (name for name in sets.V2 if name in lending.BASE or name.startswith(prefixes)),
    )


def feature_set_v3(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the simple v3 lending feature set, and return the columns that it adds or recomputes."""
    features_df = _store_feature_set(
        spark, data_dir, work_dir, "feature_set_v3", sets.V3
    )
    return _select_features(features_df, feature_names(sets.V3))


@scratch_scope()
def _store_feature_set(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    name: str,
    features: Features,
) -> DataFrame:
    features_df = add_features(
        impute_missing_values(merged_customers(spark, data_dir)), features
    ).drop(ROW_ID)
    return Store.for_job(spark, name, work_dir).write_table(name, features_df)


def _build_imputed_features(
    spark: SparkSession, data_dir: str, features: Features
) -> DataFrame:
    input_df = select_input_columns(
        merged_customers(spark, data_dir), features, ["customer_id", "employment_type"]
    )
    return build_feature_table(impute_missing_values(input_df), features)


def _select_features(table: DataFrame, names: Iterable[str]) -> DataFrame:
    return table.selectExpr(
        "customer_id", *(name for name in names if name in table.columns)
    )
