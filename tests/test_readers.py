"""Tests that CSV, JSON Lines and XML sources yield the same rows as Parquet. All files are synthetic."""

import shutil

import pyarrow.parquet as pq
import pytest

from riskloom.features.cleaning import cleaned_customers, cleaned_new_applications
from riskloom.plans.cleaning import clean_customers
from riskloom.plans.intake import clean_exported_customers
from riskloom.plans.matrices import prepare_feature_sets
from riskloom.session import create_summary_table
from riskloom.sources import catalog
from riskloom.sources.readers import read_feature_lists, read_keyed_source, read_source
from tests.comparing import (
    assert_same_rows,
    collect_expr,
    get_expected_rows,
    records,
    create_table,
)
from tests.plain_uploads import TABLES_BY_NAME, read_upload

FILES = {
    "application_metadata.csv": ",customer_ref,application_hour,default\n0,12.0,9,1\n1,C-13,9,0\n2,14,noon,0\n",
    "demographics.csv": ',cust_id,annual_income,employment_type\r\n0, 012 ,"""$1,200""",FT\r\n',
    "financial_ratios.jsonl": '{"cust_num": "12", "monthly_income": 100.5, "credit_utilization": "0.5"}\n\n',
    "geographic_data.xml": (
        "<customers><customer><id>12</id><state> A &amp; B </state><cost_of_living_index> 101 "
        "</cost_of_living_index><previous_zip_code/></customer></customers>"
    ),
    "loan_details.csv": "loan_type,customer_id,loan_term\nmortgage,12,360.0\n",
}


@pytest.fixture
def exported_dir(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    credit_history_df = create_table(
        spark, [("12", 700), ("none", 1)], "customer_number string, credit_score int"
    )
    credit_history_df.write.parquet(str(tmp_path / "credit_history.parquet"))
    return str(tmp_path)


def test_all_formats_join_on_customer_id(spark, exported_dir):
    (row,) = records(cleaned_customers(spark, exported_dir))
    assert {name: value for name, value in row.items() if value is not None} == {
        "customer_id": 12,
        "application_hour": 9,
        "default_label": 1,
        "credit_score": 700,
        "annual_income": 1200,
        "employment_type": "Full-time",
        "monthly_income": 100.5,
        "credit_utilization": 0.5,
        "state": " A & B ",
        "cost_of_living_index": 101,
        "loan_type": "Home Loan",
        "loan_term": 360,
    }
    assert collect_expr(
        read_source(spark, exported_dir, catalog.GEOGRAPHIC_DATA), "previous_zip_code"
    ) == [None]


@pytest.mark.parametrize(
    ("job", "rejected"),
    [
        (clean_customers, "rejected_records"),
        (clean_exported_customers, "export/rejected"),
    ],
)
def test_csv_keeps_quoted_newlines_and_rejects_extra_fields(
    spark, exported_dir, tmp_path, store, job, rejected
):
    lines = [
        "cust_id,employment_type,age",
        '12,"Retired\nearly",60',
        "12,FT,61,",
        '12,"a,b",62,surplus',
        "",
        "12",
    ]
    (tmp_path / "demographics.csv").write_text("\n".join(lines))
    cleaned_df = job(spark, exported_dir, store.root)
    assert dict(cleaned_df.select("age", "employment_type").collect()) == {
        60: "Retired\nearly",
        None: None,
    }
    rejected_rows = records(store.read_table(f"{rejected}/demographics"))
    assert {row["rejected_text"] for row in rejected_rows} == set(lines[2:4])
    assert all(row["file_id"].endswith("demographics.csv") for row in rejected_rows)


def test_cleaned_export_matches_reference_parsers(spark, small_dir, tmp_path):
    export_files = pq.read_table(f"{small_dir}/export_files.parquet").to_pylist()
    for name, table in TABLES_BY_NAME.items():
        parsed = [
            row
            for file in export_files
            if file["dataset"] == name
            for row in read_upload(file, line_breaks=True)
        ]
        string_cols = [
            column
            for column, data_type in table.columns.items()
            if data_type == "string"
        ]
        rows = [
            row
            | {table.keys[0]: row["customer_id"]}
            | {c: str(row[c]) for c in string_cols if row[c] is not None}
            for row in parsed
            if row
        ]
        create_summary_table(spark, rows, table.schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    shutil.copyfile(
        f"{small_dir}/credit_history.parquet", tmp_path / "credit_history.parquet"
    )
    expected = get_expected_rows(str(tmp_path), "clean_customers")
    assert expected
    assert_same_rows(clean_exported_customers(spark, small_dir), expected)


def test_new_applications_fall_back_to_training_layout_with_warning(
    spark, exported_dir, caplog
):
    applicants_df = cleaned_new_applications(spark, exported_dir)
    assert "holds no new_applications" in caplog.text
    assert "default_label" not in applicants_df.columns
    assert dict(applicants_df.select("customer_id", "credit_score").collect()) == {
        12: 700,
        14: None,
    }


def test_missing_key_column_falls_back_to_application_id(spark, tmp_path):
    (tmp_path / "application_metadata.csv").write_text("application_id,default\n5,1\n")
    applications_df = read_keyed_source(spark, str(tmp_path), catalog.APPLICATIONS)
    assert records(applications_df) == [{"customer_id": 5, "default_label": 1}]


def test_preparation_requires_label(spark, exported_dir, tmp_path):
    (tmp_path / "application_metadata.csv").write_text("customer_ref\n12\n")
    with pytest.raises(ValueError, match="default_label"):
        prepare_feature_sets(spark, exported_dir)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="demographics"):
        read_source(spark, str(tmp_path), catalog.DEMOGRAPHICS)
    with pytest.raises(FileNotFoundError, match="feature_lists"):
        read_feature_lists(spark, str(tmp_path))


def test_feature_lists_are_trimmed_and_deduplicated(spark, tmp_path):
    rows = [
        ("v1", 4, "a"),
        ("v1", 3, "b"),
        ("v1", 2, " \t"),
        ("v1", 1, "\xa0a "),
        ("v2", 1, "A"),
    ]
    create_table(spark, rows, catalog.FEATURE_LISTS.schema).write.parquet(
        str(tmp_path / "feature_lists.parquet")
    )
    assert read_feature_lists(spark, str(tmp_path)) == {"v1": ["a", "b"], "v2": ["A"]}
