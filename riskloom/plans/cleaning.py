"""Jobs that merge, clean, audit and split the customer data."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import cleaning
from riskloom.operators import audit, splits
from riskloom.operators.frames import repartition_small_scan
from riskloom.sources import catalog
from riskloom.sources.catalog import LABEL
from riskloom.sources.readers import (
    read_keyed_source,
    read_keyed_sources,
    rejected_records,
)
from riskloom.storage.scratch import scratch_scope
from riskloom.storage.store import Store


@scratch_scope()
def clean_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the six sources into the cleaned customer table, and write it for downstream jobs.

    CSV records with more fields than their header are quarantined under ``rejected_records``.
    """
    store = Store.for_job(spark, "clean_customers", work_dir)
    for name, rejected in rejected_records(spark, data_dir).items():
        store.write_table(f"rejected_records/{name}", rejected)
    return store.write_table(
        "clean_customers", cleaning.cleaned_customers(spark, data_dir)
    )


def clean_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and clean the applications to be scored, keeping applicants who are missing from some sources."""
    return cleaning.cleaned_new_applications(spark, data_dir)


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many applicants each source drops or duplicates in the merge."""
    return audit.audit_merge(read_keyed_sources(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten columns with the most missing values after merging and cleaning."""
    return audit.most_missing(cleaning.cleaned_customers(spark, data_dir))


def parse_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the provider's currency strings into numbers."""
    financials = repartition_small_scan(
        read_keyed_source(spark, data_dir, catalog.FINANCIAL_RATIOS)
    )
    return cleaning.parse_numbers(financials.drop(*catalog.PROVIDER_RATIOS))


def standardize_employment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of employment type to four standard labels."""
    demographics = read_keyed_source(spark, data_dir, catalog.DEMOGRAPHICS)
    return cleaning.standardize_categories(
        demographics.select("row_no", "customer_id", "employment_type")
    )


def standardize_loan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map loan types to the standard products, and convert unrecognized types to title case."""
    loans = read_keyed_source(spark, data_dir, catalog.LOAN_DETAILS)
    return cleaning.standardize_categories(loans.select("customer_id", "loan_type"))


def impute_employment_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing employment lengths with the employment type's median, falling back to the overall median."""
    demographics = read_keyed_source(spark, data_dir, catalog.DEMOGRAPHICS)
    demographics = demographics.select(
        "row_no", "customer_id", "employment_type", "employment_length"
    )
    return cleaning.fill_employment_length(cleaning.clean_values(demographics))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of customers for testing, stratified by the default label."""
    labels = splits.get_complete_customer_labels(read_keyed_sources(spark, data_dir))
    return splits.assign_stratified_split(labels).drop("draw")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all labelled customers to five folds of equal size and default rate."""
    labels = splits.customer_labels(
        read_keyed_source(spark, data_dir, catalog.APPLICATIONS)
    )
    assignments = splits.assign_stratified_split(labels, test_share=0)
    return assignments.selectExpr(
        "customer_id", LABEL, f"{splits.fold_expr(splits.NUM_FOLDS)} AS fold"
    )
