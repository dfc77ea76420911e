"""Tests that run jobs on three synthetic customers and compare the output with hand-calculated results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.plans import cleaning, encoding, ensembles, features, profiles
from riskloom.sources import catalog
from tests.comparing import records

INPUT_TABLES = {
    "application_metadata": {
        "row_no": [1, 2, 3, 4],
        "customer_ref": [1, 2, 3, None],
        "application_hour": [9, 22, None, 18],
        "application_day_of_week": [0, 3, None, 4],
        "account_open_year": [2024, 2020, None, 2022],
        "channel": ["online", "branch", None, "online"],
        "marketing_campaign": ["A", "A", None, "B"],
        "default_label": [0, 1, 0, 0],
    },
    "new_applications": {
        "row_no": [1, 2],
        "customer_ref": [1, 8],
        "channel": ["phone", "online"],
        "marketing_campaign": ["B", "C"],
    },
    "credit_history": {
        "customer_number": [1, 2, 3, 9, 9],
        "credit_score": [580, 741, 999, 1, 1],
        "num_credit_accounts": [4, -1, None, None, None],
        "account_diversity_index": [0.2, 0.4, 1.0, None, None],
    },
    "demographics": {
        "row_no": [1, 2, 3],
        "cust_id": [1, 2, 3],
        "age": [30, None, 50],
        "annual_income": ["$24,000", "-8", "12k"],
        "employment_type": ["FT", None, None],
        "employment_length": [9.0, 1.0, None],
    },
    "financial_ratios": {
        "cust_num": [1, 2, 3],
        "monthly_income": ["2,000", "0", "1000"],
        "monthly_payment": ["$300", "100", "500"],
        "existing_monthly_debt": ["(900)", "50", None],
        "available_credit": ["1000", "0", None],
        "debt_to_income_ratio": [0.25, 0.75, math.nan],
        "credit_utilization": [0.5, 0.0, None],
    },
    "geographic_data": {
        "id": [1, 2, 3],
        "state": ["North", " north", None],
        "regional_median_income": ["40000", "0", None],
        "cost_of_living_index": ["120", "100", None],
    },
    "loan_details": {
        "customer_id": [1, 2, 3],
        "loan_amount": ["$8,000", "500", "0"],
        "loan_term": [36, 0, 12],
    },
    "model_scores": {
        "customer_id": [1, 1, 7, 1, 8],
        "model_key": ["a", "a", "a", "b", "b"],
        "split_name": ["oof", "oof", "oof", "oof", "new"],
    },
}

EXPECTED_BY_CUSTOMER = {
    features.timing_features: {
        "business_hours": [1, 0, 0, 0],
        "late_night_application": [0, 1, 0, 0],
        "mid_week": [0, 1, 0, 0],
        "is_monday": [1, 0, 0, 0],
        "new_account": [1, 0, 0, 0],
        "mature_account": [0, 1, 0, 0],
        "account_age_squared": [1, 25, None, 9],
    },
    features.repayment_features: {
        "total_monthly_obligations": [1200, 150, None],
        "total_obligation_ratio": [0.6, None, None],
        "free_cash_flow": [800, -150, None],
        "free_cash_flow_pct": [40, None, None],
        "high_payment_stress": [1, 0, 0],
        "total_loan_cost": [10_800, 0, 6_000],
        "total_interest_paid": [2_800, 0, 6_000],
        "effective_interest_multiplier": [1.35, 0, None],
    },
    features.power_transforms: {
        "annual_income_log": [math.log(24_001), None, 0],
        "annual_income_squared": [576e6, 64, 0],
        "annual_income_cbrt": [20 * 3 ** (1 / 3), 0, 0],
        "monthly_payment_sqrt": [300**0.5, 10, 500**0.5],
    },
    features.skew_and_polynomial_terms: {
        "annual_income_log": [math.log(24_001), 0, 0],
        "num_credit_accounts_sqrt": [2, 0, 0],
        "employment_length_sqrt": [3, 1, 0],
        "credit_score_times_debt_to_income_ratio": [145, 555.75, None],
        "annual_income_times_loan_amount": [192e6, -4_000, None],
        "age_squared": [900, None, 2_500],
        "age_times_employment_length": [270, None, None],
    },
    features.category_crosses: {
        "state_employment_interaction": ["North_Full-time", " north_nan", None],
        "state_credit_bin_interaction": ["North_poor", " north_excellent", None],
    },
    features.advanced_ratio_features: {
        "income_to_regional_cost_adjusted": [0.5, None, None],
        "available_credit_to_income_ratio": [0.5, 0, None],
        "payment_to_available_credit_ratio": [0.3, None, None],
        "debt_burden_score": [0.5, 0.5, None],
        "credit_depth_score": [0, 0.625, 1],
    },
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("by_hand")
    for table in (
        *catalog.TRAINING_SOURCES,
        catalog.NEW_APPLICATIONS,
        catalog.MODEL_SCORES,
    ):
        rows = pa.table(INPUT_TABLES[table.name]).to_pylist()
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), tmp_dir / f"{table.name}.parquet"
        )
    return str(tmp_dir)


@pytest.mark.parametrize("job", EXPECTED_BY_CUSTOMER)
def test_features(spark, data_dir, job):
    rows = sorted(
        records(job(spark, data_dir)), key=lambda row: row["customer_id"] or math.inf
    )
    for name, expected in EXPECTED_BY_CUSTOMER[job].items():
        assert [row[name] for row in rows] == pytest.approx(expected), name


def test_merge_audit(spark, data_dir):
    applications, credit_history, *_ = sorted(
        cleaning.merge_audit(spark, data_dir).collect(), key=lambda row: row.join_step
    )
    assert tuple(applications) == ("application_metadata", 1, 4, 1, 3, 0, 0, 0, 3, 3)
    assert tuple(credit_history) == ("credit_history", 2, 5, 0, 4, 1, 0, 1, 3, 3)


def test_missing_value_report_breaks_ties_by_column_name(spark, data_dir):
    report = sorted(
        cleaning.missing_value_report(spark, data_dir).collect(),
        key=lambda row: row.missing_rank,
    )
    assert len(report) == 10
    assert list(map(tuple, report[:2])) == [
        ("annual_debt_payment", 1, 3, 100),
        ("application_id", 2, 3, 100),
    ]


def test_quality_issues(spark, data_dir):
    issues = (
        profiles.quality_issues(spark, data_dir)
        .where("dataset = 'demographics'")
        .drop("dataset")
        .collect()
    )
    assert sorted((name, issue, round(metric)) for name, issue, metric in issues) == [
        ("annual_income", "numeric_like", 67),
        ("education", "mostly_null", 100),
        ("employment_type", "mostly_null", 67),
        ("employment_type", "single_value", 1),
    ]


def test_unseen_and_null_campaigns_are_binned_as_other(spark, data_dir):
    binned_rows = sorted(encoding.top_category_binning(spark, data_dir).collect())
    assert [row.marketing_campaign_binned for row in binned_rows] == [
        "B",
        "OTHER_CAMPAIGN",
        "A",
        "A",
        "OTHER_CAMPAIGN",
        "B",
    ]


def test_sparse_one_hot_encoding(spark, data_dir):
    # Index order: channel (nan, online), campaign (nan), employment type (nan), state (North, nan).
    assert sorted(
        map(tuple, encoding.one_hot_drop_first(spark, data_dir).collect())
    ) == [
        ("new", 1, 6, [4]),
        ("new", 8, 6, [1, 3, 5]),
        ("train", 1, 6, [1, 4]),
        ("train", 2, 6, [3]),
        ("train", 3, 6, [0, 2, 3, 5]),
    ]


def test_score_coverage(spark, data_dir):
    assert sorted(
        map(tuple, ensembles.score_coverage_check(spark, data_dir).collect())
    ) == [
        ("a", "new", 1, 0, 1, 0, 0, False),
        ("a", "oof", 2, 2, 0, 1, 1, True),
        ("b", "new", 1, 1, 0, 0, 0, True),
        ("b", "oof", 2, 1, 1, 0, 0, False),
    ]
