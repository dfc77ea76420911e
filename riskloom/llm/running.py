"""Running totals that scale to arbitrarily large groups."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64


def add_shuffled_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
    row_count: int,
    seed: int = 0,
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``weight`` within each group, in pseudo-random order.

    Rows are ordered by a seeded hash of ``group_cols`` and ``order_cols``, across about ``sqrt(row_count)`` buckets.
    Each bucket is summed independently and offset by the total of the preceding buckets, so no window partition holds
    an entire group. The ``group_cols`` must not contain nulls.
    """
    row_hash = xxhash64(lit(seed), *group_cols, *order_cols)
    bucketed = df.withColumn("stripe", pmod(row_hash, lit(1 + math.isqrt(row_count))))
    bucket_totals = bucketed.groupBy(*group_cols, "stripe").agg(
        F.sum(weight).alias("total")
    )
    cumulative_total = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("stripe")
    )
    bucket_offsets = bucket_totals.select(
        *group_cols, "stripe", (cumulative_total - col("total")).alias("before")
    )
    bucket_window = (
        Window.partitionBy(*group_cols, "stripe")
        .orderBy(row_hash, *order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = bucketed.join(bucket_offsets.hint("merge"), [*group_cols, "stripe"])
    return with_offsets.withColumn(
        "before", col("before") + F.sum(weight).over(bucket_window) - weight
    ).drop("stripe")
