"""Count-based column profiles: nulls, distinct values, frequent values and text quality issues."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.parsing import WHITESPACE_REGEX, is_blank
from riskloom.operators.frames import aggregate
from riskloom.profiling.columns import ColumnSet, SourceColumn
from riskloom.session import map_in_parallel

# Columns with up to this many distinct values list all of them; other columns list only the most frequent ones.
MAX_FULLY_LISTED_VALUES = 100
NUM_TOP_VALUES = 50

# Name substrings that suggest an identifier column, and the number of sample values to show for one.
KEY_NAME_PARTS = ("id", "ref", "num", "customer")
NUM_SAMPLE_VALUES = 5

# Thresholds above which a column is flagged with a data quality issue.
MAX_NULL_PERCENTAGE = 50
MAX_CATEGORY_VALUES = 1_000
MAX_NUMERIC_LIKE_PERCENTAGE = 10

# 2 ** 14 HyperLogLog registers keep the standard error of distinct counts below 1 percent.
_SKETCH_BITS = 14

TEXT_QUALITY_CHECKS = {
    "untrimmed_count": rf"value RLIKE r'^[{WHITESPACE_REGEX}]|[{WHITESPACE_REGEX}]\z'",
    "blank_count": is_blank("value"),
    "numeric_like_count": rf"value RLIKE r'^[0-9{WHITESPACE_REGEX}$,.\-]++\z'",
}


def compute_basic_profile(
    columns: ColumnSet, text_counts_df: DataFrame | None = None
) -> list[dict]:
    """Compute row, null and exact distinct counts for every column, plus quality issue counts for string columns.

    Pass ``text_counts_df`` to reuse the value counts of the string columns if they are already materialized.
    """

    def profile_data_type(data_type: str) -> list[dict]:
        typed_columns = columns.where(lambda column: column.data_type == data_type)
        conditions = {
            "non_null_count": "value IS NOT NULL",
            "null_count": "value IS NULL",
            "row_count": "true",
        }
        conditions |= TEXT_QUALITY_CHECKS if data_type == "string" else {}
        count_exprs = {
            name: f"sum(IF({condition}, value_count, 0))"
            for name, condition in conditions.items()
        }
        counts_df = (
            text_counts_df
            if data_type == "string" and text_counts_df is not None
            else typed_columns.tally()
        )
        return typed_columns.summarize(
            counts_df, distinct_count="count(value)", **count_exprs
        )

    data_types = sorted({column.data_type for column in columns.columns})
    return [
        record
        | {"null_percentage": _percentage(record["null_count"], record["row_count"])}
        for records in map_in_parallel(columns.spark, profile_data_type, data_types)
        for record in records
    ]


def estimate_distinct_counts(columns: ColumnSet) -> list[dict]:
    """Compute exact non-null counts and approximate distinct counts, shuffling only HyperLogLog sketches."""
    hashes_df = columns.values(
        lambda value: f"IF({value} IS NULL, NULL, xxhash64({value}))"
    )
    estimate_expr = f"least(hll_sketch_estimate(hll_sketch_agg(value, {_SKETCH_BITS})), count(value))"
    return columns.summarize(
        hashes_df, value_count="count(value)", approx_distinct=estimate_expr
    )


def count_text_issues(columns: ColumnSet) -> list[dict]:
    """Count the untrimmed, blank and numeric-like values in each string column, shuffling only partial counts."""
    text_columns = columns.of_kind("categorical")
    count_exprs = {
        name: f"count_if({condition})"
        for name, condition in TEXT_QUALITY_CHECKS.items()
    }
    return text_columns.summarize(
        text_columns.values(), value_count="count(value)", **count_exprs
    )


def get_frequent_values(
    columns: ColumnSet, text_counts_df: DataFrame | None = None
) -> DataFrame:
    """Rank each string column's values by descending count, keeping only the top ones if cardinality is high."""
    text_columns = columns.of_kind("categorical")
    counts_df = (
        text_columns.tally() if text_counts_df is None else text_counts_df
    ).where("value IS NOT NULL")
    # Referencing ``value_count`` keeps the plan of ``counts_df`` the same in both branches, so they share one shuffle.
    cardinality_df = aggregate(
        counts_df, ["column_no"], distinct_count="count_if(value_count > 0)"
    )
    rank_expr = "row_number() OVER (PARTITION BY column_no ORDER BY value_count DESC, value) AS value_rank"
    # With a constant limit on the rank, each task shuffles only its local top values to the column's window partition.
    ranked_df = counts_df.selectExpr("*", rank_expr).where(
        f"value_rank <= {MAX_FULLY_LISTED_VALUES}"
    )
    frequent_df = ranked_df.join(broadcast(cardinality_df), "column_no")
    frequent_df = frequent_df.where(
        f"distinct_count <= {MAX_FULLY_LISTED_VALUES} OR value_rank <= {NUM_TOP_VALUES}"
    )
    return frequent_df.selectExpr(
        *text_columns.names(),
        "value AS category_value",
        "value_count",
        "value_rank",
        "distinct_count",
    )


def key_columns(columns: ColumnSet) -> ColumnSet:
    """Select the columns whose names suggest that they are identifiers."""
    return columns.where(
        lambda column: any(part in column.name.lower() for part in KEY_NAME_PARTS)
    )


def with_sample_values(columns: ColumnSet, profile: Sequence[Mapping]) -> list[dict]:
    """Return the ``profile`` records for the given columns, each with a few non-null sample values as strings."""
    by_column = {
        (record["dataset"], record["column_name"]): record for record in profile
    }

    def add_samples(column: SourceColumn) -> dict:
        values_df = (
            columns.tables[column.dataset]
            .selectExpr(f"string({column.value}) AS value")
            .dropna()
        )
        samples = [row.value for row in values_df.take(NUM_SAMPLE_VALUES)]
        return {**by_column[column.dataset, column.name], "sample_values": samples}

    return map_in_parallel(columns.spark, add_samples, columns.columns)


def find_issues(profile: Sequence[Mapping]) -> list[dict]:
    """Return one record per column and data quality issue found in the output of ``compute_basic_profile``."""
    return [
        {
            "dataset": record["dataset"],
            "column_name": record["column_name"],
            "issue": issue,
            "measure": measure,
        }
        for record in profile
        for issue, measure in _iter_column_issues(record)
    ]


def _iter_column_issues(record: Mapping) -> Iterator[tuple[str, float]]:
    if (record["null_percentage"] or 0) > MAX_NULL_PERCENTAGE:
        yield "mostly_null", record["null_percentage"]
    if record["distinct_count"] == 1:
        yield "single_value", 1.0
    if record["column_kind"] == "categorical":
        if record["distinct_count"] > MAX_CATEGORY_VALUES:
            yield "high_cardinality", float(record["distinct_count"])
        numeric_like_pct = (
            _percentage(record["numeric_like_count"], record["non_null_count"]) or 0
        )
        if numeric_like_pct > MAX_NUMERIC_LIKE_PERCENTAGE:
            yield "numeric_like", numeric_like_pct


def _percentage(count: int, total: int) -> float | None:
    return 100 * count / total if total else None
