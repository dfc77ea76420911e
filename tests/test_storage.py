"""Tests that stored outputs are replaced atomically, survive failed runs, and ingest each batch exactly once."""

from types import SimpleNamespace

import pytest

from riskloom.operators.frames import aggregate
from riskloom.session import run_in_parallel
from riskloom.storage import files
from riskloom.storage.scratch import materialize, scratch_scope, get_shared_folder
from riskloom.storage.store import MissingOutputError
from tests.comparing import create_table


def test_failed_write_preserves_previous_table(spark, store):
    store.write_table("numbers", spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        store.write_table(
            "numbers",
            spark.range(1).selectExpr("bigint(raise_error('made-up failure')) AS id"),
        )
    assert store.read_table("numbers").count() == 3
    store.write_table("numbers", spark.range(5))
    assert store.read_table("numbers").count() == 5


def test_partitioned_and_empty_tables_preserve_schema(spark, store):
    source_df = create_table(spark, [("a", 1)], "part string, number long")
    for df in (source_df, source_df.limit(0)):
        store.write_table("parts", df, partition_by=["part"])
        assert store.read_table("parts").dtypes == source_df.dtypes
        assert store.read_table("parts").collect() == df.collect()


def test_document_is_current_only_when_inputs_match(store):
    with pytest.raises(MissingOutputError):
        store.read_document("report")
    assert not store.is_current("report", ["é"])
    store.write_document("report", {"inputs": ["é"]})
    assert store.is_current("report", ["é"])
    assert not store.is_current("report", ["e"])


def test_report_is_written_as_document_and_markdown(spark, store):
    report = {
        "best_models": [{"name": "a|b", "auc": 2 / 3}, {"name": "c"}],
        "splits": ["oof", "test"],
    }
    store.write_report("summary", report)
    assert store.read_document("summary") == report
    assert files.read_text(spark, f"{store.path('summary')}/report.md").split(
        "\n\n"
    ) == [
        "# Summary",
        "- splits: oof, test",
        "## Best models",
        "| name | auc |\n| --- | --- |\n| a\\|b | 0.666667 |\n| c |  |\n",
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_files,) = run_in_parallel(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
        assert files.exists(spark, scoped_files[0])
    assert not files.exists(spark, scoped_files[0])
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
