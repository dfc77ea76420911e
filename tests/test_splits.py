"""Tests that splits and folds are exactly stratified, random, and independent of row order and partitioning."""

import pytest

from riskloom.operators.splits import customer_labels, assign_stratified_split
from riskloom.plans.cleaning import stratified_folds, stratified_split
from tests.comparing import get_expected_rows, create_table


def test_split_holds_out_20_percent_of_each_label(spark, awkward_dir):
    labels = {}
    for row in get_expected_rows(awkward_dir, "merged_customers"):
        labels[row["customer_id"]] = max(
            row["default_label"], labels.get(row["customer_id"], 0)
        )
    split = stratified_split(spark, awkward_dir).toPandas()
    assert sorted(zip(split.customer_id, split.default_label)) == sorted(labels.items())
    for _, customers in split.groupby("default_label"):
        assert (customers.split_name == "test").sum() == round(len(customers) / 5)


def test_folds_are_balanced_and_uncorrelated_with_customer_id(spark, medium_dir):
    folds = stratified_folds(spark, medium_dir).toPandas()
    sizes = folds.groupby(["default_label", "fold"]).size().unstack()
    assert folds.customer_id.is_unique
    assert list(sizes.columns) == [0, 1, 2, 3, 4]
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    assert abs(folds.customer_id.rank().corr(folds.fold)) < 0.06


def test_split_is_independent_of_row_order_duplicates_and_table_size(spark, request):
    df = spark.range(500).selectExpr(
        "id AS customer_id", "bigint(id % 7 = 0) AS default_label"
    )
    baseline = set(assign_stratified_split(customer_labels(df)).collect())
    assert (
        set(assign_stratified_split(customer_labels(df), seed=1).collect()) != baseline
    )
    request.getfixturevalue("as_if_large")
    assert (
        set(
            assign_stratified_split(
                customer_labels(df.union(df).repartition(3))
            ).collect()
        )
        == baseline
    )


def test_labels_are_required(spark):
    with pytest.raises(ValueError, match="default_label"):
        customer_labels(create_table(spark, [(1,)], "customer_id long"))
