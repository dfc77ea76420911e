"""Profiles of numeric columns: range, moments, percentiles and outliers."""

from riskloom.functions import sql
from riskloom.operators.distribution import describe_columns
from riskloom.profiling.columns import ColumnSet
from riskloom.session import map_in_parallel

PERCENTILES = {f"p{percent}": percent / 100 for percent in (1, 5, 25, 50, 75, 95, 99)}
OUTLIER_STD_THRESHOLD = 3

# Accuracy of ``percentile_approx``; the relative rank error is 1 / accuracy.
_SKETCH_ACCURACY = 4_000


def exact_profile(columns: ColumnSet) -> list[dict]:
    """Compute exact statistics per numeric column. Outliers need the standard deviation, so they take a second pass."""
    numeric_columns = columns.of_kind("numeric")

    def describe_dataset(dataset: str) -> list[dict]:
        names = [
            sql.quote(column.name)
            for column in numeric_columns.columns
            if column.dataset == dataset
        ]
        return list(
            describe_columns(
                numeric_columns.tables[dataset].selectExpr(*names), PERCENTILES
            ).values()
        )

    column_stats = [
        stats
        for result in map_in_parallel(
            numeric_columns.spark, describe_dataset, numeric_columns.tables
        )
        for stats in result
    ]
    mean, stddev = (
        f"{sql.array(sql.double(stats[name]) for stats in column_stats)}[column_no]"
        for name in ("mean_value", "std_value")
    )
    records = numeric_columns.summarize(
        numeric_columns.values(_as_double),
        # Recompute on mean-centered values to avoid precision loss in columns of large, closely spaced IDs.
        spread=f"stddev_samp(value - {mean})",
        zero_count="count_if(value = 0)",
        negative_count="count_if(value < 0)",
        outlier_count=f"count_if({stddev} > 0 AND abs(value - {mean}) > {OUTLIER_STD_THRESHOLD} * {stddev})",
    )
    for record, stats in zip(records, column_stats, strict=True):
        centered_stddev = record.pop("spread")
        record.update(stats, std_value=stats["std_value"] and centered_stddev)
    return records


def approximate_profile(columns: ColumnSet) -> list[dict]:
    """Compute the exact count and range and approximate percentiles of every numeric column in a single pass."""
    numeric_columns = columns.of_kind("numeric")
    probabilities = sql.array(map(sql.double, PERCENTILES.values()))
    percentiles_expr = f"percentile_approx(value, {probabilities}, {_SKETCH_ACCURACY})"
    records = numeric_columns.summarize(
        numeric_columns.values(_as_double),
        default=None,
        value_count="count(value)",
        min_value="min(value)",
        max_value="max(value)",
        **{
            name: f"{percentiles_expr}[{index}]"
            for index, name in enumerate(PERCENTILES)
        },
    )
    return [record | {"value_count": record["value_count"] or 0} for record in records]


def _as_double(value: str) -> str:
    return f"double({value})"
