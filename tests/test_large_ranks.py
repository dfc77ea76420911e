"""Tests that the partition count for ranking scales with the number of values."""

from riskloom.operators import distribution, partitioning
from riskloom.operators.distribution import Distribution, Measure
from riskloom.operators.relative import ROW_ID, percentile_rank, build_rank_table
from riskloom.storage.scratch import materialize
from tests.comparing import collect_expr


def test_sort_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(distribution, "UNCUT_ROWS", 0)
    monkeypatch.setattr(distribution, "RANGE_ROWS", 32)
    monkeypatch.setattr(partitioning, "TASK_ROWS", 500)
    measures = [Measure("double(id)"), Measure("double(2 * id)")]
    ranked_df = Distribution(materialize(spark.range(5_000)), measures).rank(["id"])
    assert (
        max(
            collect_expr(
                ranked_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        < 1_000
    )
    assert collect_expr(
        ranked_df, "count_if(below = id AND ties = 1 AND total = 5000)"
    ) == [10_000]


def test_rank_table_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 500)
    df = materialize(spark.range(3_000).selectExpr("id", f"id AS {ROW_ID}"))
    ranks_df = build_rank_table(
        df, {"up": percentile_rank("id"), "down": percentile_rank("-id")}
    )
    ranks_df = materialize(ranks_df.selectExpr("*", "spark_partition_id() AS task"))
    assert max(collect_expr(ranks_df.groupBy("task").count(), "count")) < 500
    assert collect_expr(
        ranks_df,
        f"count_if(up = ({ROW_ID} + 1) / 3000 AND down = (3000 - {ROW_ID}) / 3000)",
    ) == [3_000]
