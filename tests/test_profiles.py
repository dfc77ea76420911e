"""Tests for data profiling, including approximation error bounds, empty tables and edge-case values."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from riskloom.plans import profiles
from riskloom.profiling import counts, numbers
from riskloom.profiling.columns import ColumnSet
from tests.comparing import get_expected_rows, create_table


@pytest.fixture(scope="module")
def cells(awkward_dir) -> dict[tuple[str, str], list]:
    """Return the non-null values of each source column, keyed by dataset and column name."""
    values = defaultdict(list)
    for cell in get_expected_rows(awkward_dir, "source_cells"):
        if cell["value"] is not None:
            value = cell["value"] if cell["number"] is None else cell["number"]
            values[cell["dataset"], cell["column_name"]].append(value)
    return values


def test_approx_distinct_counts_are_within_tolerance(spark, medium_dir):
    exact = {
        (row["dataset"], row["column_name"]): row
        for row in get_expected_rows(medium_dir, "profile_sources")
    }
    for row in profiles.approx_distinct_profile(spark, medium_dir).collect():
        expected = exact.pop((row.dataset, row.column_name))
        assert row.approx_distinct <= row.value_count == expected["non_null_count"]
        assert row.approx_distinct == pytest.approx(
            expected["distinct_count"], rel=0.05, abs=2
        )
    assert not exact


def test_approx_percentiles_are_within_tolerance(spark, awkward_dir, cells):
    for row in profiles.approx_percentile_profile(spark, awkward_dir).collect():
        values = sorted(cells[row.dataset, row.column_name])
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in numbers.PERCENTILES.items():
            min_rank = max(math.floor((quantile - 0.001) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.001) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_key_column_overview_includes_five_sample_values(spark, awkward_dir, cells):
    rows = profiles.key_column_overview(spark, awkward_dir).collect()
    overview = {(row.dataset, row.column_name): row for row in rows}
    assert overview.keys() == {
        key
        for key in cells
        if any(part in key[1] for part in ("id", "ref", "num", "customer"))
    }
    for key, row in overview.items():
        samples = Counter(
            map(float if row.column_kind == "numeric" else str, row.sample_values)
        )
        assert samples.total() == 5
        assert samples <= Counter(cells[key])
        assert row.distinct_count == len(set(cells[key]))


def test_insights_are_stored_by_dataset_and_column(spark, small_dir, store):
    profiles.profile_sources(spark, small_dir, store.root)
    insights = store.read_document("insights")["demographics"]
    assert {"p99", "outlier_count", "null_percentage"} <= insights["age"].keys()
    assert (
        insights["employment_type"]["value_counts"]["Full-time"]
        > 0
        < insights["employment_type"]["untrimmed_count"]
    )
    assert all(store.read_document("profile_report").values())


def test_report_has_statistics_section_for_each_column(spark, awkward_dir, store):
    stats = defaultdict(dict)
    value_counts = defaultdict(list)
    sections = defaultdict(list)
    for name in ("profile_sources", "numeric_profile", "text_quality_profile"):
        for row in get_expected_rows(awkward_dir, name):
            stats[row["dataset"], row["column_name"]] |= row
    for row in sorted(
        get_expected_rows(awkward_dir, "category_value_counts"),
        key=lambda row: row["value_rank"],
    ):
        value_counts[row["dataset"], row["column_name"]].append(
            (row["category_value"], row["value_count"])
        )
    for entry in sorted(
        profiles.column_profile_report(spark, awkward_dir, store.root).collect()
    ):
        sections[entry.dataset, entry.column_name].append(entry)

    report = Path(store.path("profile_report"), "report.md").read_text()
    assert sections.keys() == stats.keys() and report.index(
        "## Quality issues"
    ) > report.rindex("### ")
    for key, entries in sections.items():
        display_limit = 20 if stats[key]["distinct_count"] > 100 else 30
        expected = stats[key] | {"more_values": len(value_counts[key]) - display_limit}
        assert [entry.entry_no for entry in entries] == list(range(1, len(entries) + 1))
        reported_counts = [
            (entry.category_value, entry.figure)
            for entry in entries
            if entry.item == "value"
        ]
        assert reported_counts == value_counts[key][:display_limit]
        reported_stats = {
            entry.item: entry.figure for entry in entries if entry.item != "value"
        }
        assert reported_stats == pytest.approx(
            {item: expected[item] for item in reported_stats}
        )
        assert len(reported_stats) == (
            18
            if expected["column_kind"] == "numeric"
            else 7 + (expected["more_values"] > 0)
        )
        assert "\n".join(f"- {entry.entry_text}" for entry in entries) in report


def test_profiles_handle_empty_tables_and_edge_case_values(spark):
    rows = [
        (0.0, 2**53, ""),
        (-0.0, 2**53 + 1, " "),
        (math.nan, None, None),
        (math.inf, None, "$1\n"),
    ]
    edge_case_df = create_table(spark, rows, "x double, n bigint, s string")
    columns = ColumnSet.of({"odd": edge_case_df, "empty": edge_case_df.limit(0)})
    profile = {
        (record["dataset"], record["column_name"]): record
        for record in counts.compute_basic_profile(columns)
    }
    assert [profile["odd", name]["distinct_count"] for name in "xns"] == [1, 2, 3]
    assert [profile["odd", "s"][check] for check in counts.TEXT_QUALITY_CHECKS] == [
        2,
        2,
        2,
    ]
    assert (
        profile["empty", "x"]["row_count"],
        profile["empty", "x"]["null_percentage"],
    ) == (0, None)
    for profiler in (numbers.exact_profile, numbers.approximate_profile):
        assert [(record["value_count"], record["p50"]) for record in profiler(columns)][
            ::2
        ] == [(2, 0), (0, None)]
