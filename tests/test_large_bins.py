"""Tests that the ranking query plan contains the range lookup only once, unless a value is too frequent to sort."""

import pytest

from riskloom.operators import distribution
from riskloom.operators.distribution import Distribution, Measure
from riskloom.storage.scratch import materialize
from tests.comparing import collect_expr


@pytest.mark.parametrize(("highest", "searches"), [(999, 1), (500, 2)])
def test_range_boundaries_are_ranked_separately_only_when_skewed(
    spark, monkeypatch, highest, searches
):
    monkeypatch.setattr(distribution, "UNCUT_ROWS", 0)
    df = materialize(
        spark.range(3_000).selectExpr(f"least(id DIV 3, {highest}) AS amount")
    )
    ranked_df = Distribution(df, [Measure("double(amount)")]).rank(["amount"])
    assert (
        ranked_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("Generate explode")
        == searches
    )
    expected_ties = f"IF(amount = {highest}, 3000 - 3 * amount, 3)"
    assert collect_expr(
        ranked_df,
        f"count_if(below = 3 * amount AND ties = {expected_ties} AND total = 3000)",
    ) == [3_000]
