"""Intermediate tables written to shared cluster storage, so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.storage.files import TemporaryFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_lock = threading.Lock()
_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folders: ContextVar[dict[str, TemporaryFolder]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    spark_context = spark.sparkContext
    with _lock:
        if spark_context.getCheckpointDir() is None:
            configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            if not configured_dir and spark_context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            spark_context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="riskloom-")
            )
        return spark_context.getCheckpointDir()


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so that later actions avoid recomputation and see the same data.

    The files are deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    spark = rows.sparkSession
    parent = get_shared_folder(spark)
    folders = _scoped_folders.get(_application_folders)
    with _lock:
        if parent not in folders:
            folders[parent] = TemporaryFolder(spark, parent)
    path = f"{folders[parent].path}/{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in this scope on exit. Results must be written or collected before then."""
    folders: dict[str, TemporaryFolder] = {}
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders.values():
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage while preserving partitioning, for iterative training algorithms."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
