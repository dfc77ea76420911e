"""Jobs that fit encoders on the training data and apply them to training rows and new applicants."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import cleaning, sets
from riskloom.features.derive import add_features, select_features
from riskloom.operators.frames import with_columns
from riskloom.preprocessing import encoders
from riskloom.preprocessing.levels import (
    LevelCounts,
    choose_encoding,
    count_indicators,
    collapse_rare_levels,
    get_most_frequent_values,
)
from riskloom.preprocessing.matrix import (
    FeatureMatrix,
    name_at_position_expr,
    sanitize_names,
)
from riskloom.preprocessing.preparation import split_customers
from riskloom.preprocessing.preprocessor import Preprocessor, get_numeric_columns
from riskloom.preprocessing.simple import SimplePreprocessor
from riskloom.session import run_in_parallel, create_summary_table
from riskloom.sources.catalog import APPLICATIONS, LABEL, NEW_APPLICATIONS
from riskloom.sources.readers import read_feature_lists, read_keyed_sources
from riskloom.storage.scratch import materialize, scratch_scope
from riskloom.storage.store import Store

log = logging.getLogger(__name__)

# Long-tailed categorical columns: (number of top values to keep, label for the remaining values).
TOP_CATEGORY_LIMITS = {
    "loan_officer_id": (20, "OTHER_OFFICER"),
    "marketing_campaign": (10, "OTHER_CAMPAIGN"),
}

# Categorical columns of the cleaned table, their low-cardinality subset, and those added by feature set v2.
SOURCE_CATEGORIES = (
    "channel",
    "marketing_campaign",
    "loan_officer_id",
    "employment_type",
    "education",
    "state",
    "loan_type",
    "channel_loan_details",
    "currency_code",
)
LOW_CARDINALITY_CATEGORIES = (
    "channel",
    "employment_type",
    "loan_type",
    "channel_loan_details",
    "currency_code",
)
V2_CATEGORIES = (
    "credit_score_bin",
    "credit_score_bin_v2",
    "loan_amount_bin",
    "state_employment_interaction",
    "state_credit_bin_interaction",
)


def choose_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose ordinal, one-hot, target or frequency encoding for each categorical column in feature set v2."""
    df = cleaning.merged_customers(spark, data_dir)
    df = df.select(
        "customer_id", LABEL, "credit_score", "loan_amount", *SOURCE_CATEGORIES
    )
    levels = LevelCounts.count(
        add_features(df, select_features(sets.V2, V2_CATEGORIES)),
        SOURCE_CATEGORIES + V2_CATEGORIES,
    )
    choices = []
    for name, count in levels.level_counts.items():
        encoding = choose_encoding(name, count)
        width = count_indicators(count) if encoding == "onehot" else 1
        choices.append(
            {
                "column_name": name,
                "level_count": count,
                "encoding": encoding,
                "output_width": width,
            }
        )
    schema = "column_name string, level_count bigint, encoding string, output_width int"
    return create_summary_table(spark, choices, schema)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the ordered categorical columns using their natural order."""
    columns = (
        "education",
        "credit_score_bin",
        "income_category",
        "loan_amount_category",
    )
    encoded_df = _encode_train_and_new(spark, data_dir, columns, encoders.ordinal)
    return encoded_df.withColumnsRenamed({name: f"{name}_code" for name in columns})


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode low-cardinality columns as indicator arrays; binary columns get a single indicator."""
    encoded_df = _encode_train_and_new(
        spark, data_dir, LOW_CARDINALITY_CATEGORIES, encoders.one_hot
    )
    return encoded_df.withColumnsRenamed(
        {name: f"{name}_onehot" for name in LOW_CARDINALITY_CATEGORIES}
    )


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode all categorical columns, regardless of cardinality, into one sparse vector per row."""
    return _encode_train_and_new(
        spark, data_dir, SOURCE_CATEGORIES, encoders.sparse_one_hot
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode state and campaign with their training default rates, smoothed towards the overall rate."""
    columns = ("state", "marketing_campaign")
    encoded_df = _encode_train_and_new(spark, data_dir, columns, encoders.target)
    return encoded_df.withColumnsRenamed(
        {name: f"cat_target__{name}" for name in columns}
    )


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each loan officer by their relative frequency in the training applications."""
    train_df, new_df = read_keyed_sources(
        spark, data_dir, (APPLICATIONS, NEW_APPLICATIONS)
    ).values()
    combined_df = _union_train_and_new(
        train_df, new_df, ["row_no", "customer_id", "loan_officer_id"]
    )
    encoded_df = encoders.encode_frequency(
        combined_df, LevelCounts.count(train_df, ["loan_officer_id"])
    )
    return encoded_df.withColumnRenamed("loan_officer_id", "cat_freq__loan_officer_id")


def top_category_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most frequent loan officers and campaigns in the training data and bucket the rest as "other"."""
    train_df, new_df = read_keyed_sources(
        spark, data_dir, (APPLICATIONS, NEW_APPLICATIONS)
    ).values()
    binned_exprs = {
        f"{name}_binned": collapse_rare_levels(
            name, get_most_frequent_values(train_df, name, limit), other_label
        )
        for name, (limit, other_label) in TOP_CATEGORY_LIMITS.items()
    }
    combined_df = _union_train_and_new(
        train_df, new_df, ["row_no", "customer_id", *TOP_CATEGORY_LIMITS]
    )
    return with_columns(combined_df, binned_exprs).drop(*TOP_CATEGORY_LIMITS)


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with training medians and standardize all numeric columns."""

    def fit() -> tuple[DataFrame, Preprocessor]:
        df = cleaning.cleaned_customers(spark, data_dir)
        df = df.selectExpr("customer_id", *get_numeric_columns(df))
        return df, Preprocessor.fit(df)

    (train_df, scaler), new_df = run_in_parallel(
        spark, fit, lambda: cleaning.cleaned_new_applications(spark, data_dir)
    )
    return scaler.transform(
        _union_train_and_new(train_df, new_df, train_df.columns),
        keep=["batch", "customer_id"],
    ).rows


def preprocess_new_applications(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save the full preprocessor, then reload it to encode new applicants."""
    matrix = _encode_new_applications(
        Store.for_job(spark, "preprocess_new_applications", work_dir), data_dir
    )
    return matrix.cells(["customer_id"]).drop("list_position")


def simple_preprocessing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save the unsupervised preprocessor, then reload it to encode new applicants.

    The encoded training rows are also saved, as sparse vectors ready for model training.
    """
    store = (
        Store.for_job(spark, "simple_preprocessing", work_dir) / "simple_preprocessing"
    )

    @scratch_scope()
    def fit() -> None:
        train_df = split_customers(spark, data_dir, test_share=0)
        preprocessor = SimplePreprocessor.fit(train_df)
        store.write_table(
            "training_rows",
            preprocessor.vectors(train_df, ["customer_id", LABEL, "draw"]),
        )
        preprocessor.save(store)

    _, new_df = run_in_parallel(
        spark, fit, lambda: cleaning.cleaned_new_applications(spark, data_dir)
    )
    loaded_preprocessor = SimplePreprocessor.load(store)
    return loaded_preprocessor.cells(new_df, ["customer_id"]).selectExpr(
        "*", f"{loaded_preprocessor.width}L AS feature_count"
    )


def align_to_feature_list(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Align encoded new applicants to the ``encoded`` feature list, using its order and sanitized names."""
    store = Store.for_job(spark, "align_to_feature_list", work_dir)
    expected_features = read_feature_lists(spark, data_dir).get("encoded", [])
    matrix = _encode_new_applications(store, data_dir)
    alignment = matrix.alignment(expected_features)
    store.write_document("alignment", alignment)
    log.info(
        "Filled with 0: %s. Dropped: %s.", alignment["filled"], alignment["dropped"]
    )
    safe_name_expr = (
        f"{name_at_position_expr(sanitize_names(expected_features))} AS safe_name"
    )
    cells_df = matrix.cells(["customer_id"], expected_features)
    return cells_df.selectExpr(
        "customer_id", "list_position", "feature", safe_name_expr, "feature_value"
    )


def _union_train_and_new(
    train_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return train_df.selectExpr("'train' AS batch", *columns).union(
        new_df.selectExpr("'new' AS batch", *columns)
    )


def _encode_train_and_new(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    encoder: Callable[[DataFrame, LevelCounts], DataFrame],
) -> DataFrame:
    bin_features = select_features(sets.V3, columns)
    train_df = add_features(cleaning.merged_customers(spark, data_dir), bin_features)
    train_df = materialize(train_df.select("customer_id", LABEL, *columns))
    new_df = add_features(
        cleaning.merged_new_applications(spark, data_dir), bin_features
    )
    return encoder(
        _union_train_and_new(train_df, new_df, ["customer_id", *columns]),
        LevelCounts.count(train_df, columns),
    )


def _encode_new_applications(store: Store, data_dir: str) -> FeatureMatrix:
    def fit() -> None:
        Preprocessor.fit(cleaning.cleaned_customers(store.spark, data_dir)).save(
            store / "preprocessing"
        )

    _, new_df = run_in_parallel(
        store.spark,
        fit,
        lambda: cleaning.cleaned_new_applications(store.spark, data_dir),
    )
    return Preprocessor.load(store / "preprocessing").transform(
        new_df, keep=["customer_id"]
    )
