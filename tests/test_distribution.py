"""Tests that ranks, bins and quantiles match pandas, with and without range partitioning."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskloom.features.derive import add_features
from riskloom.operators.approximate_ranks import with_approximate_ranks
from riskloom.operators.distribution import Distribution, Measure, describe_columns
from riskloom.operators.relative import equal_size_bin, percentile_rank
from tests.comparing import collect_expr, create_table

QUANTILE_PROBABILITIES = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share a value and most share a group, with nulls and signed zeros."""
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice(["p", "q"]),
            rng.choice(["big"] * 6 + ["small", "", None]),
            rng.choice(
                [7.5, 7.5, 7.5, None, 0.0, -0.0, *(rng.lognormvariate(0, 5) - 1,) * 3]
            ),
        )
        for row_id in range(3000)
    ]
    return create_table(
        spark,
        [*rows, (3000, "p", "alone", 2.0)],
        "id long, part string, kind string, x double",
    )


def test_percentile_ranks(skewed, either_size):
    features = {
        "overall": percentile_rank("`x`"),
        "by_kind": percentile_rank("`x`", "`kind`"),
    }
    result = add_features(skewed, features, within=["part"]).toPandas()
    assert len(result) == 3001
    np.testing.assert_allclose(
        result.overall, result.groupby("part").x.rank(pct=True), rtol=1e-12
    )
    np.testing.assert_allclose(
        result.by_kind, result.groupby(["part", "kind"]).x.rank(pct=True), rtol=1e-12
    )


def test_summary_statistics_by_group(skewed, either_size):
    groups = skewed.toPandas().dropna().groupby("kind").x
    stats = (
        Distribution(skewed, [Measure("x", "kind")])
        .describe(QUANTILE_PROBABILITIES)
        .collect()
    )
    assert {row.peer_group for row in stats} == set(groups.groups)
    for row in stats:
        values = groups.get_group(row.peer_group)
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.mean_value == pytest.approx(values.mean())
        assert row.std_value == (
            pytest.approx(values.std()) if len(values) > 1 else None
        )
        assert row.quantiles == pytest.approx(
            values.quantile(QUANTILE_PROBABILITIES).tolist()
        )


def test_describes_constant_all_null_and_non_finite_columns(spark, either_size):
    rows = [
        (0.1, None, value)
        for value in (1.0, 2.0, float("nan"), float("inf"), float("-inf"), None, 6.0)
    ]
    stats = describe_columns(
        create_table(spark, rows, "same double, none double, odd double"),
        {"median": 0.5},
    )
    assert (stats["same"]["mean_value"], stats["same"]["std_value"]) == (0.1, 0.0)
    assert (stats["none"]["value_count"], stats["none"]["median"]) == (0, None)
    assert (stats["odd"]["value_count"], stats["odd"]["median"]) == (3, 2.0)


@pytest.mark.parametrize("amounts", [list(range(12)), [5] * 12])
def test_twelve_rows_produce_bin_sizes_3_2_2_2_3(spark, either_size, amounts):
    df = create_table(spark, [*enumerate(amounts), (12, None)], "id long, amount long")
    binned_df = add_features(
        df, {"bin": equal_size_bin("`amount`", "`id`", 5)}
    ).orderBy("id")
    assert collect_expr(binned_df, "bin") == [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 4, None]


def test_duplicates_share_a_bin_and_single_row_gets_first_bin(spark, either_size):
    features = {"bin": equal_size_bin("`amount`", "`id`", 5)}
    duplicates_df = create_table(spark, [(1, 5)] * 9 + [(2, 5)], "id long, amount long")
    assert Counter(collect_expr(add_features(duplicates_df, features), "bin")) == {
        0: 9,
        4: 1,
    }
    assert collect_expr(
        add_features(duplicates_df.where("id = 2"), features), "bin"
    ) == [0]


def test_empty_input_produces_no_ranks(skewed):
    assert (
        add_features(skewed.limit(0), {"overall": percentile_rank("`x`")}).count() == 0
    )


def test_approximate_ranks_are_within_tolerance_and_monotonic(skewed):
    df = skewed.selectExpr("*", "double(NULL) AS none")
    result = with_approximate_ranks(
        df, {"x_rank": "x", "id_rank": "id", "none_rank": "none"}
    ).toPandas()
    for name in ("x", "id"):
        np.testing.assert_allclose(
            result[f"{name}_rank"], result[name].rank(pct=True), atol=0.003
        )
        assert (
            result.dropna(subset=name)
            .sort_values(name)[f"{name}_rank"]
            .is_monotonic_increasing
        )
    assert pd.isna(result.none_rank).all()
