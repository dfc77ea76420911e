"""Equi-joins that check table sizes before broadcasting and salt hot keys to avoid skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, monotonically_increasing_id, xxhash64

from riskloom.functions import sql
from riskloom.operators.frames import aggregate, repartition_small_scan, union_all
from riskloom.session import map_in_parallel, create_summary_table
from riskloom.storage.files import is_scan, scan_bytes
from riskloom.storage.scratch import materialize

# Maximum size of a broadcast table, in Parquet bytes.
BROADCAST_BYTES = 10 << 20

# A multi-table join holds several broadcasts at once, and a broadcast row takes many times its Parquet size. The row
# count is therefore checked too, unless the table is tiny.
BROADCAST_ROWS = 200_000
UNCOUNTED_BYTES = 1 << 20

# A lookup join broadcasts only one table, so it allows more rows.
LOOKUP_ROWS = 500_000

# The driver holds at least eight bytes per broadcast cell, regardless of on-disk compression.
MAX_BROADCAST_CELLS = 2_000_000

# Prefilter a table by a batch's join keys only if it is more than this many times the size of the batch.
PREFILTER_SIZE_RATIO = 16

# A key is hot if the product of its row counts across all tables exceeds this. It is then salted into grid cells of
# about that size, capped at a few cells per shuffle partition.
HOT_KEY_ROWS = 10_000
CELLS_PER_PARTITION = 8

# Maximum number of hot keys to inline in the query plan. Larger sets are materialized as a table.
INLINE_HOT_KEYS = 1_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    stored: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size that has one row per key.

    The lookup is materialized first to get its actual size, unless it derives from a ``stored`` table that is
    itself small. A lookup within the byte, row and cell limits is broadcast, which avoids shuffling ``rows``.
    Larger lookups use a shuffle join with hot keys salted.
    """
    if not stored or scan_bytes(lookup) > BROADCAST_BYTES:
        lookup = materialize(lookup)
    if not _exceeds_broadcast_limit(lookup, LOOKUP_ROWS):
        return rows.join(broadcast(lookup), list(on), how)
    return join_all([rows, lookup], on, how)


def join_all(tables: Sequence[DataFrame], on: Sequence[str], how: str) -> DataFrame:
    """Join all tables to the first on the same key, shuffling each table once.

    ``how`` is ``inner`` or ``left``. Keys are counted first, so any table that is not a plain scan is materialized
    to avoid recomputation. Hot keys are salted over a grid with one axis per table. Each row gets one salt value on
    its own axis and is replicated along the others, so every combination of rows is produced exactly once.
    """
    first = _materialize_unless_scan(tables[0])
    others = map_in_parallel(
        first.sparkSession,
        lambda table: _materialize_unless_scan(
            _prefilter_by_batch_keys(table, first, on)
        ),
        tables[1:],
    )
    hot_keys = _find_hot_keys([first, *others], on, how)
    if hot_keys is not None:
        return _grid_join([first, *others], on, how, hot_keys)
    exceeds_limit = map_in_parallel(
        first.sparkSession, _exceeds_broadcast_limit, others
    )
    # Partitioning by the join key is unnecessary if Spark will broadcast the other tables.
    partition_cols = (
        on
        if any(exceeds_limit) or sum(map(scan_bytes, others)) > BROADCAST_BYTES
        else ()
    )
    others = [
        table.hint("merge") if is_large else table
        for table, is_large in zip(others, exceeds_limit)
    ]
    return reduce(
        lambda joined, table: joined.join(table, list(on), how),
        others,
        repartition_small_scan(first, partition_cols),
    )


def _exceeds_broadcast_limit(table: DataFrame, most_rows: int | None = None) -> bool:
    """Check if a table is too large to broadcast. Spark estimates after column pruning, so millions of keys look small."""
    size_bytes = scan_bytes(table)
    most_rows = min(
        most_rows or BROADCAST_ROWS, MAX_BROADCAST_CELLS // len(table.columns)
    )
    return size_bytes > BROADCAST_BYTES or (
        size_bytes > UNCOUNTED_BYTES and table.count() > most_rows
    )


def _materialize_unless_scan(table: DataFrame) -> DataFrame:
    return table if is_scan(table) else materialize(table)


def _get_shuffle_partitions(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join a much larger table to a small batch's broadcast keys, so that only matching rows are shuffled."""
    if scan_bytes(table) <= max(
        BROADCAST_BYTES, PREFILTER_SIZE_RATIO * scan_bytes(batch)
    ) or _exceeds_broadcast_limit(batch, LOOKUP_ROWS):
        return table
    return table.join(broadcast(batch.select(*on).distinct()), list(on), "left_semi")


def _find_hot_keys(
    tables: Sequence[DataFrame], on: Sequence[str], how: str
) -> DataFrame | None:
    """Return each hot key's hash (``_key``) and salt grid dimensions (``_axes``), or ``None`` if there are none."""
    # Rows with a null key are only retained from the first table of a left join.
    filtered_tables = [
        tables[0],
        *(table.dropna(subset=list(on)) for table in tables[1:]),
    ]
    key_hashes = union_all(
        table.select(xxhash64(*on).alias("_key"), lit(index).alias("side"))
        for index, table in enumerate(filtered_tables)
    )
    count_exprs = {
        f"rows_{i}": f"greatest(count_if(side = {i}), {int(how == 'left' and i > 0)})"
        for i in range(len(tables))
    }
    key_counts = aggregate(key_hashes, ["_key"], **count_exprs).selectExpr(
        "*", f"1D * {' * '.join(count_exprs)} AS combinations"
    )

    spark = tables[0].sparkSession
    max_cells = CELLS_PER_PARTITION * _get_shuffle_partitions(tables[0])
    # Raise each table's row count to the same exponent so that the axis sizes multiply to the target cell count.
    exponent = (
        f"log(combinations, least(ceil(combinations / {HOT_KEY_ROWS}), {max_cells}))"
    )
    axes = sql.array(
        f"int(round(pow({count_col}, {exponent})))" for count_col in count_exprs
    )
    hot_keys = key_counts.where(f"combinations > {HOT_KEY_ROWS}").selectExpr(
        "_key", f"{axes} AS _axes"
    )
    collected_keys = [row.asDict() for row in hot_keys.take(INLINE_HOT_KEYS + 1)]
    if len(collected_keys) > INLINE_HOT_KEYS:
        return materialize(hot_keys)
    return (
        broadcast(
            create_summary_table(spark, collected_keys, "_key bigint, _axes array<int>")
        )
        if collected_keys
        else None
    )


def _grid_join(
    tables: Sequence[DataFrame], on: Sequence[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    axes = [f"coalesce(_axes[{index}], 1)" for index in range(len(tables))]

    def salt_table(index: int) -> DataFrame:
        # Row IDs from a scan are stable across retries and, unlike a row hash, don't require reading any columns.
        with_ids = tables[index].withColumns(
            {"_key": xxhash64(*on), "_number": monotonically_increasing_id()}
        )
        inner_size, outer_size = (
            " * ".join(["1", *part]) for part in (axes[:index], axes[index + 1 :])
        )
        salt = f"pmod(xxhash64(_number), {axes[index]})"
        replicated = with_ids.join(hot_keys, "_key", "left").selectExpr(
            "*", f"explode(sequence(0, {inner_size} * {outer_size} - 1)) AS _copy"
        )
        cell_expr = f"_copy % ({inner_size}) + ({inner_size}) * ({salt} + {axes[index]} * (_copy DIV ({inner_size})))"
        columns = map(sql.quote, tables[index].columns)
        return replicated.selectExpr(
            *columns, f"{cell_expr} AS _cell", "true AS _matched" if index else "_axes"
        )

    # An explicit partition count prevents AQE coalescing, which would go by the small input rather than the join output.
    joined = salt_table(0).repartition(_get_shuffle_partitions(tables[0]), *on, "_cell")
    for index in range(1, len(tables)):
        salted = salt_table(index)
        joined = joined.join(
            salted.hint("merge") if _exceeds_broadcast_limit(tables[index]) else salted,
            [*on, "_cell"],
            how,
        )
        # Drop replicas that landed in an empty salt bucket: their key does match in other buckets.
        joined = joined.where(f"_matched OR {axes[index]} = 1").drop("_matched")
    return joined.drop("_cell", "_axes")
