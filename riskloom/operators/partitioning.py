"""Shuffle partitioning based on row count, so that per-task memory stays bounded as tables grow."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

TASK_ROWS = 1 << 20

# A key is frequent if it accounts for at least a tenth of a task's rows, estimated from a sample of this size per task.
_SAMPLE_ROWS_PER_TASK = 200
_FREQUENT_SAMPLE_ROWS = 20
_MAX_FREQUENT_KEYS = 10_000


def estimate_task_count(rows: DataFrame) -> int:
    """Return the smallest power-of-two task count that averages fewer than ``TASK_ROWS`` rows per task."""
    return _get_task_count(rows.count())


def repartition_by_row_count(
    rows: DataFrame, partition_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition up to ``row_count`` rows for a window or aggregate over bounded-size ``partition_cols`` groups.

    By default Spark uses the session's shuffle partition count regardless of input size. Small inputs keep that default.
    """
    num_tasks = _get_task_count(row_count)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(max(num_tasks, num_cores), *partition_cols)
        if num_tasks > 1
        else rows
    )


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    num_tasks: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply ``agg_fn``, an aggregation whose grouping columns include ``keys``, to a table with mostly rare keys.

    Partial aggregation would hold nearly every row of a file split in memory while barely reducing the shuffle.
    It is therefore only used for frequent keys, and the rest are first repartitioned into ``num_tasks`` partitions.
    Frequent keys are found by sampling, which never affects the result. ``rows`` is scanned several times, so it should
    be file-backed. If it derives from a materialized ``source`` with the same keys, that is counted and sampled instead.
    """
    source = rows if source is None else source
    num_tasks = num_tasks or estimate_task_count(source)
    if num_tasks == 1:
        return agg_fn(rows)
    key_hash = xxhash64(*keys)
    sample = source.select(*keys).sample(
        min(1.0, _SAMPLE_ROWS_PER_TASK / TASK_ROWS), seed=0
    )
    key_counts = (
        sample.groupBy(key_hash.alias("key"))
        .count()
        .where(col("count") >= _FREQUENT_SAMPLE_ROWS)
    )
    frequent_keys = [
        row.key for row in key_counts.orderBy(desc("count")).take(_MAX_FREQUENT_KEYS)
    ]
    if not frequent_keys:
        return agg_fn(rows.repartition(num_tasks, *keys))
    rare_key_aggregates = agg_fn(
        rows.where(~key_hash.isin(frequent_keys)).repartition(num_tasks, *keys)
    )
    return rare_key_aggregates.unionByName(
        agg_fn(rows.where(key_hash.isin(frequent_keys)))
    )


def _get_task_count(row_count: int) -> int:
    return 1 << (row_count // TASK_ROWS).bit_length()
