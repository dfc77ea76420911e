"""Per-level statistics of categorical columns in the training data, and the encodings derived from them.

Encodings are DataFrames with ``column_name``, ``level`` and ``code`` columns, because the cardinality of a column
such as the loan officer grows with the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from riskloom.features.lending import (
    CREDIT_SCORE_BANDS,
    INCOME_BANDS,
    LOAN_AMOUNT_BANDS,
)
from riskloom.functions import sql
from riskloom.functions.categories import level
from riskloom.operators.distribution import Distribution, Measure
from riskloom.operators.frames import aggregate
from riskloom.sources.catalog import LABEL
from riskloom.storage.scratch import materialize

# Level order (ascending) of the known ordinal columns, and the name substrings that mark a column as ordinal.
KNOWN_ORDERS = {
    "education": ("High School", "Some College", "Bachelor", "Graduate", "Advanced"),
    "credit_score_bin": tuple(CREDIT_SCORE_BANDS),
    "credit_score_bin_v2": tuple(CREDIT_SCORE_BANDS),
    "credit_score_category": tuple(CREDIT_SCORE_BANDS),
    "income_category": tuple(INCOME_BANDS),
    "loan_amount_category": tuple(LOAN_AMOUNT_BANDS),
}
ORDINAL_NAME_PARTS = ("category", "score_bin")

MAX_ONE_HOT_LEVELS = 10
MAX_TARGET_LEVELS = 30

# Target encoding weights a level's own default rate by a sigmoid of its row count. The weight is 0.5 at the
# midpoint, and a larger smoothing value makes it rise more slowly.
TARGET_MIDPOINT = 5
TARGET_SMOOTHING = 10


def choose_encoding(column: str, level_count: int) -> str:
    """Choose ``ordinal`` by column name, otherwise ``onehot``, ``target`` or ``frequency`` by cardinality."""
    if column in KNOWN_ORDERS or any(part in column for part in ORDINAL_NAME_PARTS):
        return "ordinal"
    if level_count <= MAX_ONE_HOT_LEVELS:
        return "onehot"
    return "target" if level_count <= MAX_TARGET_LEVELS else "frequency"


def count_indicators(level_count: int) -> int:
    """Return the number of one-hot indicators. Binary columns drop their first level, which is redundant."""
    return 1 if level_count == 2 else level_count


@dataclass(frozen=True)
class LevelCounts:
    """Row and loan default counts for each level of a set of categorical columns, computed in one pass."""

    counts: DataFrame
    level_counts: Mapping[str, int]
    row_count: int
    default_rate: float | None

    @classmethod
    def count(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Count the levels of one or more columns in a labelled DataFrame. Null is treated as its own level."""
        stack_args = ", ".join(
            f"{sql.text(name)}, {level(sql.quote(name))}" for name in columns
        )
        melted_df = df.selectExpr(
            LABEL, f"stack({len(columns)}, {stack_args}) AS (column_name, level)"
        )
        counts_df = materialize(
            aggregate(
                melted_df,
                ["column_name", "level"],
                row_count="count(1)",
                defaults=f"sum({LABEL})",
            )
        )
        totals = aggregate(
            counts_df,
            ["column_name"],
            levels="count(1)",
            row_count="sum(row_count)",
            defaults="sum(defaults)",
        ).collect()
        level_counts = dict.fromkeys(columns, 0) | {
            total.column_name: total.levels for total in totals
        }
        if not totals:
            return cls(counts_df, level_counts, 0, None)
        return cls(
            counts_df,
            level_counts,
            totals[0].row_count,
            totals[0].defaults / totals[0].row_count,
        )

    def indicator_levels(self, columns: Sequence[str]) -> dict[str, list[str]]:
        """Return the levels to one-hot encode for each low-cardinality column, sorted by Unicode code point."""
        by_column = {
            name: []
            for name in columns
            if self.level_counts[name] <= MAX_ONE_HOT_LEVELS
        }
        for row in self._of(list(by_column)).collect():
            by_column[row.column_name].append(row.level)
        return {
            name: sorted(levels)[-count_indicators(len(levels)) :]
            for name, levels in by_column.items()
        }

    def positions(
        self, columns: Sequence[str], orders: Mapping[str, Sequence[str]] | None = None
    ) -> DataFrame:
        """Return zero-based ordinal codes: levels in ``orders`` first, then the rest by Unicode code point."""
        when_clauses = " ".join(
            f"WHEN {sql.text(name)} THEN {sql.array(map(sql.text, reversed((orders or {}).get(name, ()))))}"
            for name in columns
        )
        order_expr = f"-array_position(CAST(CASE column_name {when_clauses} END AS ARRAY<STRING>), level)"
        sort_key = Measure(f"named_struct('place', {order_expr}, 'level', level)")
        ranked_df = Distribution(self._of(columns), [sort_key], ["column_name"]).rank(
            ["level"]
        )
        return ranked_df.selectExpr("column_name", "level", "below AS code")

    def default_rates(self, columns: Sequence[str]) -> DataFrame:
        """Return the target encoding: each level's default rate, shrunk towards the overall rate for rare levels."""
        weight = (
            f"(1 / (1 + exp(({TARGET_MIDPOINT} - row_count) / {TARGET_SMOOTHING})))"
        )
        smoothed_rate = f"{weight} * (defaults / row_count) + (1 - {weight}) * {sql.double(self.default_rate)}"
        return self._of(columns).selectExpr(
            "column_name", "level", f"{smoothed_rate} AS code"
        )

    def shares(self, columns: Sequence[str]) -> DataFrame:
        """Return the frequency encoding: each level's fraction of the training rows."""
        return self._of(columns).selectExpr(
            "column_name", "level", f"row_count / {self.row_count} AS code"
        )

    def _of(self, columns: Sequence[str]) -> DataFrame:
        return self.counts.where(col("column_name").isin(list(columns)))


def get_most_frequent_values(df: DataFrame, column: str, limit: int) -> list[str]:
    """Return the ``limit`` most frequent non-null values of a column, breaking ties by Unicode code point."""
    counts_df = df.dropna(subset=column).groupBy(column).count()
    return [
        row[column]
        for row in counts_df.orderBy(desc("count"), column).limit(limit).collect()
    ]


def collapse_rare_levels(
    column: str, top_levels: Sequence[str], other_label: str
) -> str:
    """Return a SQL expression that replaces nulls and values outside ``top_levels`` with ``other_label``."""
    value = sql.quote(column)
    return f"IF({value} IN ({', '.join(map(sql.text, [*top_levels, other_label]))}), {value}, {sql.text(other_label)})"
