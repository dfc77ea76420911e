"""Approximate percentile ranks, computed without shuffling the input rows."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators.frames import aggregate, with_columns

# The rank error is at most half a grid step plus the quantile sketch error: 0.002 + 0.0005.
_GRID_POINTS = 250
_SKETCH_ACCURACY = 2_000


def with_approximate_ranks(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """For each ``name: column``, add the column's percentile rank as ``name``, within 0.0025 even with ties.

    A single pass estimates a grid of evenly spaced quantiles per column. A value's rank is the fraction of
    grid points below it, with equal points counting as half. Each task looks up ranks locally.
    """
    # Adding zero normalizes -0.0 to 0.0, which the search over bucket splits would otherwise treat as distinct.
    inputs = {f"_{name}_input": f"{column} + 0D" for name, column in columns.items()}
    df = with_columns(df, inputs)
    values = df.selectExpr(f"posexplode({sql.array(inputs)})")
    probabilities = sql.array(
        f"{(point + 0.5) / _GRID_POINTS}D" for point in range(_GRID_POINTS)
    )
    quantiles = dict(
        aggregate(
            values,
            ["pos"],
            grid=f"percentile_approx(col, {probabilities}, {_SKETCH_ACCURACY})",
        ).collect()
    )
    grids = {name: quantiles.get(index) or [0.0] for index, name in enumerate(columns)}
    bucketizer = Bucketizer(
        splitsArray=[
            [*_get_bucket_lower_bounds(grid), math.inf] for grid in grids.values()
        ],
        inputCols=list(inputs),
        outputCols=list(columns),
    )
    ranks = {name: _bucket_rank_expr(name, grid) for name, grid in grids.items()}
    return with_columns(bucketizer.transform(df), ranks).drop(*inputs)


def _get_bucket_lower_bounds(grid: Sequence[float]) -> list[float]:
    """Return lower bounds that define one bucket per distinct grid point and one per interval between points."""
    return sorted(
        {-math.inf, *grid, *(math.nextafter(point, math.inf) for point in grid)}
    )


def _bucket_rank_expr(bucket_column: str, grid: Sequence[float]) -> str:
    half_steps = (
        str(bisect_left(grid, bound) + bisect_right(grid, bound))
        for bound in _get_bucket_lower_bounds(grid)
    )
    return f"get({sql.array(half_steps)}, int({bucket_column})) / {2 * len(grid)}"
