"""Jobs that profile the six raw sources, before any renaming or cleaning."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.profiling import counts, numbers
from riskloom.profiling.columns import ColumnSet
from riskloom.profiling.report import Profile
from riskloom.session import create_summary_table
from riskloom.sources.readers import read_sources
from riskloom.storage.scratch import scratch_scope
from riskloom.storage.store import Store

_COLUMN_KEY_SCHEMA = "dataset string, column_name string"
_PERCENTILE_SCHEMA = ", ".join(f"{name} double" for name in numbers.PERCENTILES)


def profile_sources(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Profile every column, save the results as JSON and as a report, and return the basic counts."""
    profile = _store_profile(
        Store.for_job(spark, "profile_sources", work_dir), data_dir
    )
    schema = (
        f"{_COLUMN_KEY_SCHEMA}, column_kind string, row_count bigint, non_null_count bigint, null_count bigint, "
        "null_percentage double, distinct_count bigint"
    )
    return create_summary_table(spark, profile.records, schema)


def column_profile_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the Markdown profile report with one section per column, and return the section entries."""
    profile = _store_profile(
        Store.for_job(spark, "column_profile_report", work_dir), data_dir
    )
    schema = f"{_COLUMN_KEY_SCHEMA}, entry_no int, item string, category_value string, figure double, entry_text string"
    return create_summary_table(spark, profile.entries(), schema)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, moments, exact percentiles and outlier count of every numeric column."""
    schema = (
        f"{_COLUMN_KEY_SCHEMA}, value_count bigint, min_value double, max_value double, mean_value double, "
        f"std_value double, {_PERCENTILE_SCHEMA}, zero_count bigint, negative_count bigint, outlier_count bigint"
    )
    return create_summary_table(
        spark, numbers.exact_profile(_read_source_columns(spark, data_dir)), schema
    )


def approx_percentile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of every numeric column with a relative rank error of at most 0.001."""
    schema = f"{_COLUMN_KEY_SCHEMA}, value_count bigint, min_value double, max_value double, {_PERCENTILE_SCHEMA}"
    return create_summary_table(
        spark,
        numbers.approximate_profile(_read_source_columns(spark, data_dir)),
        schema,
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column."""
    schema = f"{_COLUMN_KEY_SCHEMA}, value_count bigint, approx_distinct bigint"
    return create_summary_table(
        spark,
        counts.estimate_distinct_counts(_read_source_columns(spark, data_dir)),
        schema,
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for every string column, limited to the top 50 for high-cardinality columns."""
    return counts.get_frequent_values(_read_source_columns(spark, data_dir))


def text_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whitespace-padded, blank and numeric-looking values in every string column."""
    schema = f"{_COLUMN_KEY_SCHEMA}, value_count bigint, {', '.join(f'{name} bigint' for name in counts.TEXT_QUALITY_CHECKS)}"
    return create_summary_table(
        spark, counts.count_text_issues(_read_source_columns(spark, data_dir)), schema
    )


def key_column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile columns with identifier-like names to find candidate join keys between the sources."""
    key_columns = counts.key_columns(_read_source_columns(spark, data_dir))
    schema = f"{_COLUMN_KEY_SCHEMA}, column_kind string, null_count bigint, distinct_count bigint, sample_values array<string>"
    return create_summary_table(
        spark,
        counts.with_sample_values(
            key_columns, counts.compute_basic_profile(key_columns)
        ),
        schema,
    )


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that are mostly null, constant, too high-cardinality to encode, or numbers stored as strings."""
    issues = counts.find_issues(
        counts.compute_basic_profile(_read_source_columns(spark, data_dir))
    )
    return create_summary_table(
        spark, issues, f"{_COLUMN_KEY_SCHEMA}, issue string, measure double"
    )


@scratch_scope()
def _store_profile(store: Store, data_dir: str) -> Profile:
    profile = Profile.of(_read_source_columns(store.spark, data_dir))
    store.write_document("insights", profile.insights)
    summary = {
        "key_columns": profile.key_columns,
        "quality_issues": profile.quality_issues,
    }
    store.write_report("profile_report", summary, profile.to_markdown())
    return profile


def _read_source_columns(spark: SparkSession, data_dir: str) -> ColumnSet:
    return ColumnSet.of(
        {name: df.drop("row_no") for name, df in read_sources(spark, data_dir).items()}
    )
