"""Tests that ingested uploads match the reference parsers and that corrections are applied in order."""

import shutil
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.plans import intake
from riskloom.streaming.uploads import stream_intake_files
from tests.comparing import assert_same_rows
from tests.plain_uploads import TABLES_BY_NAME, read_upload

# Synthetic files, most of them deliberately unusual or malformed.
EDGE_CASE_FILES = {
    "application_metadata": [
        "",
        "customer_ref,default",
        "\ufeffcustomer_ref,default\n1,1\n2,0,\n \t\n,\n3",
        '\r\n\r\n"default",application_id,extra,marketing_campaign\r\n1,7.0,x,"a, ""b"" c"\r\n"","8",,""\r\n',
        ',customer_ref,application_id,loan_officer_id\n0,,9, padded \n1,4,9,"open, quote\n2,5,9,"a"b\n3,6,9,a"b',
        "marketing_campaign\n" + '"' + 'long, ""text"" ' * 5000 + '"',
    ],
    "financial_ratios": [
        '{"cust_num": 1} trailing\n{"cust_num": 1},{"cust_num": 2}\n{"cust_num": 1}]}\n[{"cust_num": 1}]\n5\nnull',
        "{'cust_num': 1}\n"
        + '{"cust_num": NaN}\n{"cust_num": 1,}\n{"cust_num": 1\n\n {} \r\n"text"',
        '{"cust_num": 9007199254740993, "monthly_income": [5], "monthly_payment": true, "CUST_NUM": 2}',
        '{"cust_num": 1, "cust_num": 12.0, "credit_utilization": "$1", "available_credit": {"a": 1}}',
        '{"cust_num": 12, "monthly_income": "(500)", "debt_service_ratio": 1e999}\n{"cust_num": 12}',
        '{"cust_num": 9007199254740993.0}\n{"cust_num":12.00000000000000000001}',
        '{"cust_num" : 1.3e1}\n{"cust_num": 01.0}',
        '{"cust_num":1}],"complete":true}\n{"cust_num":1},{"_marker":"x"}]\n{"cust_num":1,"rest":[0',
    ],
    "geographic_data": [
        "",
        "<customers/>",
        "<customers/>trailing",
        "<r><customer><id>1</id></customer></r>trailing",
        "<r><customer><id>1</id></customer></r>\n<r><customer><id>2</id></customer></r>",
        "<r><customer><id>1</id></customer><customer><id>&unknown;</id></customer></r>",
        '<?xml version="1.0"?><!-- a --><r a="1"><customer b="2"><id c="3">1</id><id>2</id></customer></r><!-- b -->\n',
        "<r><customer/><group><customer><id>9</id></customer></group><customer><state> </state></customer></r>",
        "<r><customer><id>1</id><state>A</state><STATE>B</STATE></customer><Customer><ID>2</ID></Customer></r>",
        "<r><customer><state><![CDATA[<STATE>]]></state><Id/></customer></r>",
        "<r><r></r><customer><id>6</id></customer></r>junk",
        "<r><r></r><customer><id>6</id></customer></r>\n",
        "<!DOCTYPE r><r><customer><id>7</id></customer></r><?after root?>",
        "<r><customer><id>8</id></customer></r><other/>",
        "<r><!-- </r> --><customer><state><![CDATA[a</r>b]]>&#233;</state></customer></r>",
    ],
    "credit_history": ["customer_number\n1\n"],
}


@pytest.fixture(scope="module")
def uploads(small_dir) -> pa.Table:
    sample = pq.read_table(f"{small_dir}/intake_files.parquet")
    file_texts = [
        (dataset, text) for dataset, files in EDGE_CASE_FILES.items() for text in files
    ]
    edge_case_rows = [
        {
            "file_id": file_id,
            "dataset": dataset,
            "sent_at": datetime(2025, 4, 1, 23, tzinfo=UTC),
            "file_text": text,
        }
        for file_id, (dataset, text) in enumerate(file_texts)
    ]
    return pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
    )


@pytest.fixture
def deliver(small_dir, tmp_path):
    """Return a function that appends uploads as a new Parquet part file and returns the data directory."""
    intake_dir = tmp_path / "data" / "intake_files.parquet"
    intake_dir.mkdir(parents=True)
    shutil.copyfile(
        f"{small_dir}/financial_ratios.parquet",
        intake_dir.parent / "financial_ratios.parquet",
    )

    def append_uploads(batch: pa.Table) -> str:
        pq.write_table(
            batch, intake_dir / f"part-{len(list(intake_dir.iterdir()))}.parquet"
        )
        return str(intake_dir.parent)

    return append_uploads


def compute_expected_counts(uploads: pa.Table, key_func) -> dict:
    files_by_group = defaultdict(list)
    for upload in uploads.to_pylist():
        if upload["dataset"] in TABLES_BY_NAME:
            files_by_group[key_func(upload)].append(read_upload(upload))
    counts = {}
    for group, parsed_files in files_by_group.items():
        customer_ids = [
            record["customer_id"]
            for file_records in parsed_files
            for record in file_records
            if record
        ]
        counts[group] = {
            "file_count": len(parsed_files),
            "record_count": len(customer_ids),
            "null_key_count": customer_ids.count(None),
            "customer_count": len(set(customer_ids) - {None}),
            "rejected_count": sum(
                file_records.count(None) for file_records in parsed_files
            ),
        }
    return counts


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (intake.load_application_csv, "application_metadata"),
        (intake.load_financial_jsonl, "financial_ratios"),
        (intake.load_geographic_xml, "geographic_data"),
    ],
)
def test_loaded_and_rejected_records_match_reference_parsers(
    spark, uploads, deliver, store, job, dataset
):
    loaded_df = job(spark, deliver(uploads), store.root)
    files = [upload for upload in uploads.to_pylist() if upload["dataset"] == dataset]
    parsed = [
        (upload["file_id"], record)
        for upload in files
        for record in read_upload(upload)
    ]
    rejected_df = store.read_table(f"rejected/{dataset}").select("file_id")
    assert_same_rows(
        rejected_df,
        [{"file_id": file_id} for file_id, record in parsed if record is None],
    )
    assert_same_rows(
        loaded_df,
        [
            {name: record[name] for name in loaded_df.columns}
            for _, record in parsed
            if record
        ],
    )


def test_rerun_counts_each_record_once(spark, uploads, deliver, store):
    data_dir = deliver(uploads)
    intake.load_intake_files(spark, data_dir, store.root)
    expected = [
        {"dataset": name, **counts}
        for name, counts in compute_expected_counts(
            uploads, lambda u: u["dataset"]
        ).items()
    ]
    assert_same_rows(intake.load_intake_files(spark, data_dir, store.root), expected)
