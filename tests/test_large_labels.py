"""Tests that the partition count for evaluation labels scales with the number of labels."""

from riskloom.operators import partitioning
from riskloom.operators.splits import customer_labels
from riskloom.plans import ensembles
from riskloom.sources.catalog import APPLICATIONS
from riskloom.sources.readers import read_keyed_source
from riskloom.storage.scratch import materialize
from tests.comparing import assert_same_rows, collect_expr, records


def test_label_partition_size_is_bounded(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 100)
    _, labels_df = ensembles._read_scores_and_labels(spark, awkward_dir)
    labels_df = materialize(labels_df.selectExpr("*", "spark_partition_id() AS task"))
    assert max(collect_expr(labels_df.groupBy("task").count(), "count")) < 100
    assert_same_rows(
        labels_df.drop("task"),
        records(customer_labels(read_keyed_source(spark, awkward_dir, APPLICATIONS))),
    )
