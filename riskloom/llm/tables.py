"""Helpers for reading, partitioning and materializing the tables used by the operators."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from riskloom.storage.files import scan_bytes
from riskloom.storage.scratch import materialize, scratch_scope

# A table below this size on disk is likely to be read by fewer tasks than there are cores.
SMALL_SCAN_BYTES = 24 << 20
MIN_TASK_BYTES = 256 << 10

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = threading.Lock()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small table to parallelize expensive per-row work. Large tables keep their input splits."""
    size_bytes = scan_bytes(rows)
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < SMALL_SCAN_BYTES
        else rows
    )


def text_bytes(column: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary").alias(column)


def estimate_num_partitions(rows: DataFrame, weight: Column, target_weight: int) -> int:
    """Return the number of partitions needed for each to have a total ``weight`` of about ``target_weight``."""
    return 1 + (rows.agg(F.sum(weight)).first()[0] or 0) // target_weight


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, to truncate lineage and survive executor loss."""
    with _shuffle_file_cleanup(rows.sparkSession):
        return materialize(rows, compression="zstd")


def materialize_and_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and release the intermediate tables it materialized."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stored, build())


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files on completion instead of waiting for garbage collection.

    An existing session setting is not overridden.
    """
    with _conf_lock:
        was_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        if was_unset:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
