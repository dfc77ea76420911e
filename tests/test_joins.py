"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

from collections import Counter
from functools import reduce

import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.operators import joins
from riskloom.operators.joins import join_lookup, join_all
from tests.comparing import create_table


def create_keyed_df(spark, value_column, keys):
    return create_table(
        spark,
        [(key, i % 50) for i, key in enumerate(keys)],
        f"k long, {value_column} long",
    )


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("inline_keys", [1_000, 1])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_with_hot_keys_in_any_table(
    spark, as_if_large, monkeypatch, how, inline_keys
):
    monkeypatch.setattr(joins, "INLINE_HOT_KEYS", inline_keys)
    dfs = [
        create_keyed_df(
            spark, "a", [1] * 90 + [None] * 60 + [5] * 50 + [2, 2, 3, 4, 6]
        ),
        create_keyed_df(
            spark, "b", [2] * 70 + [1] * 40 + [None] * 200 + [7] * 50 + [3, 3, 6]
        ),
        create_keyed_df(spark, "c", [3] * 80 + [4] * 45 + [1, 2, 2, 5, 6]),
    ]
    expected_df = reduce(lambda acc, df: acc.join(df, "k", how), dfs)
    salted_df = join_all(dfs, ["k"], how)
    assert salted_df.columns == expected_df.columns
    assert Counter(salted_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_table_is_prefiltered_by_small_batch_keys(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    batch_df = create_keyed_df(spark, "a", [1, 1, 2, 900, None])
    source_df = create_keyed_df(spark, "b", [*range(500), *[2] * 80, None])
    joined_df = join_all([batch_df, source_df], ["k"], how)
    assert spark.read.parquet(*joined_df.inputFiles()).count() == 82
    assert Counter(joined_df.collect()) == Counter(
        batch_df.join(source_df, "k", how).collect()
    )


def test_duplicate_hot_key_rows_are_distributed_across_partitions(
    spark, as_if_large, without_broadcasts
):
    df = spark.range(0, 9000, 1, 32).selectExpr("IF(id % 10 < 8, 0, id) AS k")
    lookup_df = spark.range(9000).selectExpr("id AS k", "id AS v")
    partition_sizes = (
        join_lookup(df, lookup_df, ["k"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_sizes) == 9000
    assert max(row["count"] for row in partition_sizes) < 3000


def test_many_to_many_hot_key_is_distributed_across_partitions(spark):
    dfs = [
        spark.range(0, 2_500, 1, 1).selectExpr(
            "IF(id < 2000, 0, id) AS k", f"id AS {name}"
        )
        for name in "ab"
    ]
    partition_sizes = [
        row["count"]
        for row in join_all(dfs, ["k"], "inner")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2_000**2 + 500
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_join_lookup_keeps_unmatched_rows(spark, either_size):
    df = create_table(
        spark,
        [("x", "a")] * 50 + [("x", None)] * 50 + [("y", "a")],
        "part string, name string",
    )
    lookup_df = create_table(
        spark, [("x", "a", 1)], "part string, name string, code long"
    )
    row_counts = Counter(
        map(tuple, join_lookup(df, lookup_df, ["part", "name"]).collect())
    )
    assert row_counts == {("x", "a", 1): 50, ("x", None, None): 50, ("y", "a", None): 1}
