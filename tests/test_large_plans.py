"""Tests that driver-side overhead stays small for large tables."""

import pytest

from riskloom.operators import distribution
from riskloom.operators.distribution import Distribution, Measure
from riskloom.storage.scratch import materialize
from tests.comparing import collect_expr


@pytest.mark.parametrize(
    "result",
    [lambda dist: dist.rank(["id"]), lambda dist: dist.describe([0.5])],
    ids=["ranks", "quantiles"],
)
def test_plan_size_grows_linearly_with_range_search_depth(spark, monkeypatch, result):
    monkeypatch.setattr(distribution, "UNCUT_ROWS", 0)
    df = materialize(spark.range(200))

    def count_scalar_subqueries(range_bits: int) -> int:
        monkeypatch.setattr(distribution, "MIN_RANGE_BITS", range_bits)
        result_df = result(Distribution(df, [Measure("double(id)")]))
        return (
            result_df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("scalar-subquery")
        )

    assert 0 < count_scalar_subqueries(6) <= 2 * count_scalar_subqueries(3)


def test_ranks_are_exact_with_thousands_of_ranges(spark, monkeypatch):
    monkeypatch.setattr(distribution, "UNCUT_ROWS", 0)
    monkeypatch.setattr(distribution, "MIN_RANGE_BITS", distribution.DEFAULT_RANGE_BITS)
    ranked_df = Distribution(
        materialize(spark.range(10_000)), [Measure("double(id)")]
    ).rank(["id"])
    assert collect_expr(
        ranked_df, "count_if(below = id AND ties = 1 AND total = 10000)"
    ) == [10_000]


def test_range_count_is_capped_across_columns_and_quantiles_stay_exact(
    spark, monkeypatch
):
    monkeypatch.setattr(distribution, "UNCUT_ROWS", 0)
    monkeypatch.setattr(distribution, "RANGE_ROWS", 1)
    dist = Distribution(
        materialize(spark.range(3_001)),
        [Measure(f"double(id + {offset})") for offset in range(12)],
    )
    boundaries_df = dist.ranged_values().where("range_no % 2 = 1")
    assert 0 < boundaries_df.count() <= 1 << distribution.DEFAULT_RANGE_BITS
    quantiles = collect_expr(dist.describe([0.25, 0.5]).orderBy("measure"), "quantiles")
    assert quantiles == [[750 + offset, 1_500 + offset] for offset in range(12)]
