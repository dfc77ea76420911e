"""Spark session setup for the CLI, plus helpers that work with any session."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# The JVM does not JIT-compile methods larger than 8000 bytes, which whole-stage codegen can exceed on wide
# tables. With this limit, Spark falls back to generating many small methods for those stages.
CODEGEN_METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")

MAX_THREADS = 16
MAX_SUMMARY_ROWS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_for_wide_tables(spark: SparkSession) -> None:
    """Apply ``CODEGEN_METHOD_LIMIT`` unless the session already sets it. Affects performance only, not results."""
    if spark.conf.get(CODEGEN_METHOD_LIMIT[0], None) is None:
        spark.conf.set(*CODEGEN_METHOD_LIMIT)


def map_in_parallel[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    threads: int = MAX_THREADS,
) -> list[R]:
    """Run an independent Spark action per item concurrently, so that short jobs don't leave the cluster idle.

    Threads inherit the caller's job group and scratch scope. Results are returned in the order of ``items``.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run zero-argument actions concurrently with ``map_in_parallel`` and return their results."""
    return map_in_parallel(spark, lambda action: action(), actions)


def create_summary_table(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as one per model or feature. Extra keys are ignored."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def collect_summary_records(summary_df: DataFrame) -> list[dict]:
    """Collect a small DataFrame (one row per model, column or split), raising if it exceeds ``MAX_SUMMARY_ROWS``."""
    rows = summary_df.take(MAX_SUMMARY_ROWS + 1)
    if len(rows) > MAX_SUMMARY_ROWS:
        raise ValueError(
            f"expected a summary, but found over {MAX_SUMMARY_ROWS} rows of {summary_df.columns}"
        )
    return [row.asDict(recursive=True) for row in rows]
