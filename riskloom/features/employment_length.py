"""Impute missing employment lengths with the median per employment type, falling back to the overall median."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.functions import sql
from riskloom.operators.distribution import Distribution, Measure
from riskloom.operators.frames import with_columns
from riskloom.operators.joins import join_lookup
from riskloom.session import create_summary_table
from riskloom.storage.scratch import materialize
from riskloom.storage.store import Store

# Impute only if the number of non-null lengths exceeds this threshold.
MIN_NON_NULL_LENGTHS = 100

# Lengths in years have low cardinality. Up to this many distinct (type, length) pairs, the medians are
# computed on the driver from a histogram.
MAX_HISTOGRAM_CELLS = 20_000


@dataclass(frozen=True)
class EmploymentLengthFill:
    """Median imputer for ``employment_length``. A no-op if fitted on too few non-null values."""

    by_type: DataFrame | None = None
    overall: float | None = None

    @classmethod
    def fit(cls, rows: DataFrame) -> Self:
        """Compute the exact median per employment type, then the overall median after per-type imputation."""
        if "employment_length" not in rows.columns:
            return cls()
        lengths_df = _ensure_employment_type(rows).select(
            "employment_type", "employment_length"
        )
        histogram = (
            lengths_df.groupBy(lengths_df.columns).count().take(MAX_HISTOGRAM_CELLS + 1)
        )
        if len(histogram) <= MAX_HISTOGRAM_CELLS:
            return cls._from_histogram(rows.sparkSession, histogram)
        return cls._from_rows(materialize(lengths_df))

    def apply(self, rows: DataFrame) -> DataFrame:
        """Impute nulls in ``employment_length``, leaving non-null values unchanged."""
        if self.by_type is None or "employment_length" not in rows.columns:
            return rows
        joined_df = join_lookup(
            _ensure_employment_type(rows),
            self.by_type,
            ["employment_type"],
            stored=True,
        )
        imputed_expr = (
            f"coalesce(employment_length, median, {sql.double(self.overall)})"
        )
        return with_columns(joined_df, {"employment_length": imputed_expr}).selectExpr(
            *rows.columns
        )

    def save(self, store: Store) -> None:
        """Save the medians so later batches can be imputed with the training statistics."""
        if self.by_type is not None:
            store.write_table("by_type", self.by_type)
        store.write_document("overall", self.overall)

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load an imputer written by ``save``."""
        overall = store.read_document("overall")
        return cls() if overall is None else cls(store.read_table("by_type"), overall)

    @classmethod
    def _from_histogram(cls, spark: SparkSession, histogram: Sequence[Row]) -> Self:
        counts_by_type = defaultdict(Counter)
        null_counts = Counter()
        for emp_type, length, count in histogram:
            if length is None:
                null_counts[emp_type] = count
            else:
                counts_by_type[emp_type][length] = count
        all_counts = Counter()
        for counts in counts_by_type.values():
            all_counts.update(counts)
        if all_counts.total() <= MIN_NON_NULL_LENGTHS:
            return cls()
        medians = {
            emp_type: _median(counts)
            for emp_type, counts in counts_by_type.items()
            if emp_type is not None
        }
        for emp_type, median in medians.items():
            all_counts[median] += null_counts[emp_type]
        records = [
            {"employment_type": emp_type, "median": median}
            for emp_type, median in medians.items()
        ]
        return cls(
            create_summary_table(
                spark, records, "employment_type string, median double"
            ),
            _median(all_counts),
        )

    @classmethod
    def _from_rows(cls, lengths_df: DataFrame) -> Self:
        if (
            lengths_df.where("employment_length IS NOT NULL").count()
            <= MIN_NON_NULL_LENGTHS
        ):
            return cls()
        medians_df = Distribution(
            lengths_df, [Measure("employment_length", "employment_type")]
        ).describe([0.5])
        by_type_df = materialize(
            medians_df.selectExpr(
                "peer_group AS employment_type", "quantiles[0] AS median"
            )
        )
        overall_df = Distribution(
            cls(by_type_df).apply(lengths_df), [Measure("employment_length")]
        ).describe([0.5])
        return cls(by_type_df, overall_df.first().quantiles[0])


def fill_employment_length(rows: DataFrame) -> DataFrame:
    """Impute missing employment lengths with medians fitted on the same DataFrame."""
    return EmploymentLengthFill.fit(rows).apply(rows)


def _ensure_employment_type(rows: DataFrame) -> DataFrame:
    return (
        rows
        if "employment_type" in rows.columns
        else with_columns(rows, {"employment_type": "string(NULL)"})
    )


def _median(counts: Counter) -> float:
    values, frequencies = zip(*sorted(counts.items()))
    total = sum(frequencies)
    lower, upper = np.searchsorted(
        np.cumsum(frequencies), [(total - 1) // 2, total // 2], side="right"
    )
    return (values[lower] + values[upper]) / 2
