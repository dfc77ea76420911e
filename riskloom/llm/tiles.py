"""Pairwise comparison of the rows in a group, using tiles of bounded size regardless of group size.

Inputs must have integer ``group`` and ``id`` columns. A group that exceeds the block size limit is hash-partitioned
into blocks by ``id``, and each pair of blocks forms a tile. No rows are dropped.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskloom.llm.tables import stored
from riskloom.llm.tasks import Batches, align_batches_to_groups

TILE_KEYS = ("group", "tile_row", "tile_column")


def build_cross_join_tiles(
    left: DataFrame, right: DataFrame, weight: Column, block_weight: int
) -> DataFrame:
    """Build tiles that cover each left-right row pair in a group exactly once. ``is_left`` marks each row's side."""
    df = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    is_left = col("is_left")
    df = _with_block_counts(
        df, block_weight, rows_down=when(is_left, weight), across=when(~is_left, weight)
    )
    block_id = pmod(
        xxhash64("id"), when(is_left, col("rows_down")).otherwise(col("across"))
    )
    num_other_blocks = when(is_left, col("across")).otherwise(col("rows_down"))
    replicated = df.withColumn(
        "facing", explode(sequence(lit(0), num_other_blocks - 1))
    )
    tile_columns = {
        "tile_row": when(is_left, block_id).otherwise(col("facing")),
        "tile_column": when(is_left, col("facing")).otherwise(block_id),
    }
    return _repartition_by_tile(
        replicated.withColumns(tile_columns).drop("rows_down", "across", "facing")
    )


def build_pair_tiles(df: DataFrame, block_rows: int) -> DataFrame:
    """Build self-join tiles that cover each unordered pair of rows in a group exactly once.

    Diagonal tiles (``tile_row = tile_column``) pair all their rows; other tiles pair ``is_left`` rows with the rest.
    """
    df = _with_block_counts(df, block_rows, parts=lit(1))
    block_id = pmod(xxhash64("id"), col("parts"))
    replicated = df.withColumn("facing", explode(sequence(lit(0), col("parts") - 1)))
    tile_columns = {
        "tile_row": least(block_id, "facing"),
        "tile_column": greatest(block_id, "facing"),
        "is_left": block_id <= col("facing"),
    }
    return _repartition_by_tile(
        replicated.withColumns(tile_columns).drop("parts", "facing")
    )


def iter_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each tile in a partition that has at least two rows."""
    for batch, starts, sizes in align_batches_to_groups(batches, TILE_KEYS):
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            yield batch.slice(start, size)


def _with_block_counts(
    df: DataFrame, block_weight: int, **weights: Column
) -> DataFrame:
    """Add a per-group block count for each of ``weights``. The lookup table holds only oversized groups: Spark
    broadcasts it if its files are small, and otherwise uses a shuffle join and splits the skewed partitions.
    """
    counts = df.groupBy("group").agg(
        *(ceil(F.sum(w) / block_weight).alias(name) for name, w in weights.items())
    )
    oversized = stored(counts.where(greatest(lit(1), *weights) > 1))
    return df.join(oversized, "group", "left").fillna(1, list(weights))


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS)
