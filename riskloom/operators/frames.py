"""Common DataFrame transformations built on SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quote
from riskloom.storage.files import scan_bytes

_SPLIT_BYTES = 128 << 20
_MIN_TASK_BYTES = 64 << 10


def with_columns(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection. All expressions are evaluated against the input columns."""
    if not exprs:
        return rows
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def aggregate(
    rows: DataFrame, group_cols: Sequence[str], /, **agg_exprs: str
) -> DataFrame:
    """Group by ``group_cols`` and compute the named SQL aggregates."""
    return rows.groupBy(*group_cols).agg(
        *(F.expr(f"{expr} AS {quote(name)}") for name, expr in agg_exprs.items())
    )


def get_latest_rows(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window so that partial aggregation reduces hot keys before the shuffle.
    """
    latest_exprs = {
        name: f"max_by({quote(name)}, {order_by})"
        for name in rows.columns
        if name not in keys
    }
    return aggregate(rows, keys, **latest_exprs)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name."""
    return reduce(DataFrame.unionByName, tables)


def repartition_small_scan(
    scan: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Repartition a scan that has too few splits to use every core, ahead of expensive per-row work.

    If a shuffle join follows, pass its join keys as ``partition_cols`` to avoid a second shuffle.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = scan_bytes(scan)
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        scan.repartition(num_tasks, *partition_cols)
        if num_tasks > 1 and size_bytes < num_cores * _SPLIT_BYTES
        else scan
    )
