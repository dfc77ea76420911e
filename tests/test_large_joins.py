"""Tests that a table with many rows is never broadcast, however small its selected columns are on disk."""

import pytest

from riskloom.operators import joins
from riskloom.storage.scratch import materialize


@pytest.mark.parametrize("hot_rows", [0, 50])
def test_narrow_table_with_many_rows_uses_sort_merge_join(spark, monkeypatch, hot_rows):
    for name, value in {
        "BROADCAST_ROWS": 100,
        "UNCOUNTED_BYTES": 0,
        "HOT_KEY_ROWS": 20,
    }.items():
        monkeypatch.setattr(joins, name, value, raising=False)
    left_df = materialize(
        spark.range(-hot_rows, 500).selectExpr("greatest(id, 0) AS id")
    )
    large_df, small_df = (materialize(spark.range(size)) for size in (1_000, 10))
    joined_df = joins.join_all([left_df, large_df, small_df], ["id"], "left")
    assert (
        joined_df._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin")
        == 1
    )
    assert joined_df.count() == 500 + hot_rows


@pytest.mark.parametrize(("keys", "is_broadcast"), [(100, True), (1_000, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, keys, is_broadcast
):
    for name, value in {
        "BROADCAST_ROWS": 50,
        "LOOKUP_ROWS": 100,
        "UNCOUNTED_BYTES": 0,
    }.items():
        monkeypatch.setattr(joins, name, value, raising=False)
    lookup_df = materialize(spark.range(keys).selectExpr("id", "id % 2 AS split"))
    joined_df = joins.join_lookup(
        materialize(spark.range(2_000)), lookup_df, ["id"], "inner", stored=True
    )
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().sparkPlan().toString()
    ) == is_broadcast
    assert joined_df.where("split = id % 2").count() == keys


@pytest.mark.parametrize(("figures", "is_broadcast"), [(1, True), (40, False)])
def test_lookup_is_broadcast_only_within_cell_limit(
    spark, monkeypatch, figures, is_broadcast
):
    monkeypatch.setattr(joins, "UNCOUNTED_BYTES", 0)
    lookup_df = spark.range(60_000).selectExpr(
        "id", *(f"id % 2 AS figure_{i}" for i in range(figures))
    )
    joined_df = joins.join_lookup(materialize(spark.range(2_000)), lookup_df, ["id"])
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().sparkPlan().toString()
    ) == is_broadcast
    assert joined_df.where("figure_0 = id % 2").count() == 2_000
