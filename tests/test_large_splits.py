"""Tests that large tables are split without collecting range boundaries on the driver."""

from riskloom.operators import distribution
from riskloom.operators.splits import assign_stratified_split
from tests.comparing import assert_same_rows, records


def test_large_split_matches_small_split_without_range_boundaries(spark, monkeypatch):
    labels = spark.range(-500, 2_500).selectExpr(
        "id AS customer_id", "bigint(id % 7 = 0) AS default_label"
    )
    expected = records(assign_stratified_split(labels))
    monkeypatch.setattr(distribution, "UNCUT_ROWS", 0)
    split_df = assign_stratified_split(labels)
    plan = split_df._jdf.queryExecution().optimizedPlan().toString()
    assert "range_no" in plan and "scalar-subquery" not in plan
    assert_same_rows(split_df, expected)
