"""Combine the column profiles of a set of tables and render them as a Markdown report."""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

from riskloom.profiling import counts, numbers
from riskloom.profiling.columns import ColumnSet
from riskloom.session import run_in_parallel, collect_summary_records
from riskloom.storage.markdown import table
from riskloom.storage.scratch import materialize

# Maximum number of values shown in the section of a low-cardinality and a high-cardinality string column.
MAX_SHOWN_VALUES = 30
MAX_SHOWN_HIGH_CARDINALITY_VALUES = 20

_COUNT_LABELS = {
    "non_null_count": "Values",
    "null_count": "Nulls",
    "null_percentage": "Nulls in percent",
    "distinct_count": "Distinct values",
}
_STATISTIC_LABELS = {
    "min_value": "Minimum",
    "max_value": "Maximum",
    "mean_value": "Mean",
    "std_value": "Standard deviation",
    "zero_count": "Zeros",
    "negative_count": "Negative values",
    "outlier_count": "Outliers",
    **{name: f"Percentile {name[1:]}" for name in numbers.PERCENTILES},
}
_TEXT_ISSUE_LABELS = {
    "untrimmed_count": "Padded values",
    "blank_count": "Blank values",
    "numeric_like_count": "Number-like values",
}


@dataclass(frozen=True)
class Profile:
    """A data profile. ``insights`` holds each column's metrics, keyed by dataset and then by column name."""

    insights: Mapping[str, Mapping[str, dict]]
    key_columns: list[dict]
    quality_issues: list[dict]

    @classmethod
    def of(cls, columns: ColumnSet) -> Self:
        """Profile all columns. Value counts of string columns are computed once and reused for all their metrics."""

        def compute_counts() -> list:
            text_counts_df = materialize(columns.of_kind("categorical").tally())
            return run_in_parallel(
                columns.spark,
                lambda: counts.compute_basic_profile(columns, text_counts_df),
                lambda: collect_summary_records(
                    counts.get_frequent_values(columns, text_counts_df)
                ),
            )

        (basic_stats, top_values), numeric_stats = run_in_parallel(
            columns.spark, compute_counts, lambda: numbers.exact_profile(columns)
        )
        insights = {
            name: {c: {"data_type": dtype} for c, dtype in df.dtypes}
            for name, df in columns.tables.items()
        }
        for record in (*basic_stats, *numeric_stats):
            insights[record["dataset"]][record["column_name"]].update(record)
        for record in sorted(top_values, key=lambda record: record["value_rank"]):
            value_counts = insights[record["dataset"]][
                record["column_name"]
            ].setdefault("value_counts", {})
            value_counts[record["category_value"]] = record["value_count"]
        return cls(
            insights,
            counts.with_sample_values(counts.key_columns(columns), basic_stats),
            counts.find_issues(basic_stats),
        )

    @property
    def records(self) -> list[dict]:
        """The metrics of every column as a flat list, in dataset order."""
        return [
            record for dataset in self.insights.values() for record in dataset.values()
        ]

    def entries(self) -> list[dict]:
        """Return the report entries of all column sections, numbered from 1 within each section."""
        return [
            {
                "dataset": record["dataset"],
                "column_name": record["column_name"],
                "entry_no": entry_no,
                **entry,
            }
            for record in self.records
            for entry_no, entry in enumerate(_iter_section_entries(record), start=1)
        ]

    def to_markdown(self) -> str:
        """Render an overview and per-column sections for each dataset, then the key columns and quality issues."""
        blocks = ["# Data profile"]
        for dataset, columns in self.insights.items():
            row_count = max(
                (record["row_count"] for record in columns.values()), default=0
            )
            overview = [
                {name: r[name] for name in ("column_name", "data_type", *_COUNT_LABELS)}
                for r in columns.values()
            ]
            blocks += [
                f"## {dataset}",
                f"{row_count:,} rows, {len(columns)} columns",
                table(overview),
            ]
            for name, record in columns.items():
                lines = (
                    f"- {entry['entry_text']}"
                    for entry in _iter_section_entries(record)
                )
                blocks += [
                    f"### {name} ({record['data_type']}, {record['column_kind']})",
                    "\n".join(lines),
                ]
        for title, records in (
            ("Key columns", self.key_columns),
            ("Quality issues", self.quality_issues),
        ):
            blocks += [f"## {title}", table(records) if records else "None."]
        return "\n\n".join(blocks) + "\n"


def _iter_section_entries(record: Mapping) -> Iterator[dict]:
    def iter_metric_entries(labels: Mapping[str, str]) -> Iterator[dict]:
        return (
            _build_entry(metric, label, record[metric])
            for metric, label in labels.items()
        )

    yield from iter_metric_entries(_COUNT_LABELS)
    if record["column_kind"] == "numeric":
        yield from iter_metric_entries(_STATISTIC_LABELS)
        return
    value_counts = list(record.get("value_counts", {}).items())
    limit = (
        MAX_SHOWN_HIGH_CARDINALITY_VALUES
        if record["distinct_count"] > counts.MAX_FULLY_LISTED_VALUES
        else MAX_SHOWN_VALUES
    )
    for value, count in value_counts[:limit]:
        yield _build_entry("value", json.dumps(value, ensure_ascii=False), count) | {
            "category_value": value
        }
    if value_counts[limit:]:
        yield _build_entry(
            "more_values", "Further frequent values", len(value_counts) - limit
        )
    yield from iter_metric_entries(_TEXT_ISSUE_LABELS)


def _build_entry(metric: str, label: str, value: float | None) -> dict:
    if value is None:
        return {"item": metric, "figure": None, "entry_text": f"{label}: none"}
    return {
        "item": metric,
        "figure": float(value),
        "entry_text": f"{label}: {round(value, 4):,}",
    }
