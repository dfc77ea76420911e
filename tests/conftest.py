"""Shared SparkSession and test data fixtures."""

import os
from pathlib import Path

import pytest

from riskloom.operators import distribution, joins
from riskloom.preprocessing import codes
from riskloom.session import build_session
from riskloom.storage.store import Store
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """The small dataset with extra nulls, duplicates and a hot customer key covering a third of some tables."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_dir), data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "work"))


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(distribution, "UNCUT_ROWS", 0)
    monkeypatch.setattr(codes, "MAX_INLINE_LEVELS", 5)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
