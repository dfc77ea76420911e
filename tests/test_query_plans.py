"""Tests for query plan scalability: column pruning, few shuffles and no single-partition stages."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from riskloom.operators import joins
from riskloom.plans import cleaning, ensembles, features, intake, profiles
from riskloom.preprocessing.preparation import prepare


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job, data_dir: str = small_dir) -> str:
        job(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def executed(spark, monkeypatch) -> list[tuple[str, list[str]]]:
    """Record the optimized plan and input files of each DataFrame written, collected or counted during the test."""
    plans = []

    def spy_on(action):
        def wrapper(target, *args, **kwargs):
            df = getattr(target, "_df", target)
            plans.append(
                (df._jdf.queryExecution().optimizedPlan().toString(), df.inputFiles())
            )
            return action(target, *args, **kwargs)

        return wrapper

    for cls, method_names in (
        (DataFrameWriter, ("parquet", "save")),
        (type(spark.range(0)), ("collect", "count")),
    ):
        for name in method_names:
            monkeypatch.setattr(cls, name, spy_on(getattr(cls, name)))
    return plans


@pytest.mark.parametrize(
    "job",
    [
        lambda store, data_dir: cleaning.clean_customers(store.spark, data_dir),
        lambda store, data_dir: prepare(store, data_dir, ["v3"]),
    ],
    ids=["cleaning", "preparation"],
)
def test_sources_are_joined_once(awkward_dir, store, as_if_large, executed, job):
    job(store, awkward_dir)
    assert (
        sum("Join" in plan and "loan_details" in str(files) for plan, files in executed)
        == 1
    )


def test_uploads_are_read_once(spark, small_dir, executed):
    intake.load_intake_files(spark, small_dir).collect()
    assert sum("intake_files.parquet" in str(files) for _, files in executed) == 1


@pytest.mark.parametrize("hot_key_rows", [20, 10_000])
def test_feature_family_prunes_unused_columns(
    plan_of, awkward_dir, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    plan = plan_of(features.category_crosses, awkward_dir)
    assert ("_cell" in plan) == (hot_key_rows == 20)
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    join_keys = {
        "customer_ref",
        "customer_number",
        "cust_id",
        "cust_num",
        "id",
        "customer_id",
    }
    assert scanned_columns - join_keys == {"state", "employment_type", "credit_score"}


def test_percentile_ranks_share_one_window_partitioned_by_range(plan_of, as_if_large):
    plan = plan_of(features.percentile_ranks)
    assert len(re.findall(r"^\(\d+\) Window", plan, re.MULTILINE)) == 1
    assert "hashpartitioning(range_no" in plan
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_low_cardinality_group_statistics_are_attached_without_shuffle(plan_of):
    assert "hashpartitioning" not in plan_of(features.state_statistics)


def test_merge_audit_has_no_joins(plan_of):
    assert "Join" not in plan_of(cleaning.merge_audit)


def test_top_values_are_limited_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 100, Partial", plan_of(profiles.category_value_counts)
    )


def test_auc_sorts_scores_only_within_ranges(plan_of, as_if_large):
    plan = plan_of(ensembles.model_metrics)
    assert "hashpartitioning(range_no" in plan
    assert "SinglePartition" not in plan
