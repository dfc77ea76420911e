"""Join the source tables into one cleaned table. Cleaning never drops rows or caps outliers."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.employment_length import fill_employment_length
from riskloom.functions import categories, parsing
from riskloom.operators.frames import with_columns
from riskloom.operators.joins import join_all
from riskloom.operators.relative import ROW_ID, with_row_ids
from riskloom.sources import catalog
from riskloom.sources.readers import read_keyed_sources, find_source_path

log = logging.getLogger(__name__)

# Columns with no predictive signal, and ingestion metadata columns.
NOISE_COLUMNS = ("random_noise_1", "referral_code", "previous_zip_code")
INGESTION_COLUMNS = ("row_no", "submitted_at")


def merged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical applications inner-joined to all sources, cleaned but not imputed."""
    return merge_customers(read_keyed_sources(spark, data_dir))


def merge_customers(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Build the ``merged_customers`` table from the six named sources, each with a ``customer_id`` join key."""
    customer_sources = dict(sources)
    applications_df = customer_sources.pop(catalog.APPLICATIONS.name).drop(
        *INGESTION_COLUMNS
    )
    return clean_values(merge_sources(applications_df, customer_sources, "inner"))


def merged_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications to score, left-joined to the customer sources, cleaned but not imputed.

    If ``data_dir`` has no new applications table, it is treated as a standalone batch in the training data layout.
    """
    table = catalog.NEW_APPLICATIONS
    if find_source_path(spark, data_dir, table) is None:
        log.warning(
            "%s holds no %s, so its %s is scored",
            data_dir,
            table.name,
            catalog.APPLICATIONS.name,
        )
        table = catalog.APPLICATIONS
    sources = read_keyed_sources(spark, data_dir, (table, *catalog.CUSTOMER_SOURCES))
    applications_df = sources.pop(table.name).drop(*INGESTION_COLUMNS, catalog.LABEL)
    return clean_values(merge_sources(applications_df, sources, "left"))


def cleaned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and imputed base table for all training features."""
    return impute_missing_values(merged_customers(spark, data_dir)).drop(ROW_ID)


def cleaned_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and imputed base table for all scoring features."""
    return impute_missing_values(merged_new_applications(spark, data_dir)).drop(ROW_ID)


def impute_missing_values(merged_df: DataFrame) -> DataFrame:
    """Impute missing employment lengths. The input is materialized with row ids first so the joins run only once."""
    return fill_employment_length(with_row_ids(merged_df))


def merge_sources(
    applications_df: DataFrame, sources: Mapping[str, DataFrame], how: str
) -> DataFrame:
    """Join the sources to applications with a non-null ``customer_id``. Duplicate join keys multiply rows.

    A column whose name collides with one from an earlier table is suffixed with its source name.
    """
    dfs = [applications_df.where("customer_id IS NOT NULL").drop(*NOISE_COLUMNS)]
    seen_columns = set(applications_df.columns) - {"customer_id"}
    for name, source_df in sources.items():
        source_df = source_df.drop(*NOISE_COLUMNS, *INGESTION_COLUMNS)
        dfs.append(
            source_df.withColumnsRenamed(
                {c: f"{c}_{name}" for c in source_df.columns if c in seen_columns}
            )
        )
        seen_columns |= set(dfs[-1].columns) - {"customer_id"}
    return join_all(dfs, ["customer_id"], how)


def parse_numbers(df: DataFrame) -> DataFrame:
    """Parse currency and numeric strings as doubles, and replace NaN and infinite values with null."""
    parse_exprs = {}
    for name, data_type in df.dtypes:
        if data_type == "double":
            parse_exprs[name] = parsing.finite_or_null(name)
        elif data_type == "string" and name in catalog.MONEY_COLUMNS:
            parse_exprs[name] = parsing.money(name)
        elif data_type == "string" and name in catalog.REGIONAL_METRICS:
            parse_exprs[name] = parsing.number(name)
    return with_columns(df, parse_exprs)


def standardize_categories(df: DataFrame) -> DataFrame:
    """Normalize employment and loan types to their canonical values."""
    rules = {
        "employment_type": categories.employment_type,
        "loan_type": categories.loan_type,
    }
    return with_columns(
        df, {name: rule(name) for name, rule in rules.items() if name in df.columns}
    )


def clean_values(df: DataFrame) -> DataFrame:
    """Apply all row-wise cleaning steps. They are stateless, so they also work on streaming DataFrames."""
    return standardize_categories(parse_numbers(df))
