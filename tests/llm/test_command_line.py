"""Tests for running a job by name from the command line."""

from riskloom.llm.__main__ import main
from tests.llm.made_up import read_rows


def test_cli_writes_job_output(spark, corpus_dir, tmp_path):
    main(
        [
            "page_main_text",
            "--data-dir",
            corpus_dir,
            "--output",
            str(tmp_path / "articles.parquet"),
        ]
    )
    assert len(read_rows(str(tmp_path), "articles")) == len(
        read_rows(corpus_dir, "pages")
    )
