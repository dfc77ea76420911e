"""Temperature-based mixing: weight each source by a power of its token share, then sample it in blocks.

An exponent of 1 preserves the original proportions, and 0 weights all sources equally.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from riskloom.llm.running import add_shuffled_running_total
from riskloom.llm.tables import stored

BLOCK_TOKENS = 1 << 14

_BISECTION_STEPS = 50
_PLACEMENT_COLUMNS = ("epoch", "source_offset", "progress", "weight")


@dataclass(frozen=True)
class MixtureConfig:
    """Target size and source balance of the mixture.

    ``budget`` is the size in tokens and defaults to the corpus size. ``entropy`` is the target entropy of the weights
    in bits; by default it is interpolated by ``evenness`` from the entropy of the token shares to that of uniform
    weights. No source is read more than ``max_epochs`` times, and this limit takes precedence over the entropy target.
    """

    budget: int | None = None
    entropy: float | None = None
    evenness: float = 0.75
    max_epochs: float = 2.0


def mix_sources(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), seed: int = 0
) -> DataFrame:
    """Return one row per document occurrence in the mixture. ``docs`` needs ``doc_id``, ``source`` and ``n_tokens``.

    Each source's documents are hashed into blocks. Every epoch reads all blocks in a newly shuffled order until the
    source's token budget is exhausted; a document is included if its midpoint falls within the budget. A source
    therefore deviates from its budget by at most half a document, and the occurrence counts of its documents differ
    by at most one.

    All input columns are preserved, and these are added or replaced: ``epoch`` (zero-based), ``source_offset`` (the
    source's token count before this occurrence), ``progress`` (0 to 1; ordering by it interleaves the sources) and the
    source's ``weight``. A null source is treated as a regular source. Rows with a null or non-positive token count are
    dropped. Every other row is a separate document, even if its id is null or duplicated, and empty input produces
    empty output.
    """
    rows = docs.where("n_tokens > 0").drop(*_PLACEMENT_COLUMNS)
    # Wrap the source in a struct to make the join key null-safe.
    rows = stored(rows.select(struct("source").alias("key"), struct("*").alias("row")))
    doc_hash = xxhash64(lit(seed), "row.doc_id", "row.n_tokens")
    rows = rows.withColumns({"tokens": col("row.n_tokens"), "draw": doc_hash})
    weights = compute_source_weights(rows.select("row.source", "row.n_tokens"), config)
    block_count = ceil(col("n_tokens") / BLOCK_TOKENS).alias("blocks")
    sources = stored(
        weights.select(
            struct("source").alias("key"), "n_tokens", "weight", "budget", block_count
        )
    )

    assigned = rows.join(sources, "key").withColumn("block", pmod("draw", "blocks"))
    blocks = assigned.groupBy("key", "block", "n_tokens", "budget").agg(
        F.sum("tokens").alias("block_tokens")
    )
    last_epoch = expr("CAST((budget - 1) DIV n_tokens AS INT)")
    block_epochs = blocks.where("budget > 0").withColumn(
        "epoch", explode(sequence(lit(0), last_epoch))
    )
    max_blocks = sources.agg(F.max("blocks")).first()[0] or 0
    shuffled = add_shuffled_running_total(
        block_epochs, ["key", "epoch"], ["block"], col("block_tokens"), max_blocks, seed
    )
    block_start = (col("epoch") * col("n_tokens") + col("before")).alias("block_start")
    schedule = (
        shuffled.select("key", "block", "epoch", block_start, "budget")
        .where("block_start < budget")
        .drop("budget")
    )

    block_window = (
        Window.partitionBy("key", "block")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = assigned.withColumn(
        "within", F.sum("tokens").over(block_window) - col("tokens")
    )
    mixture = with_offsets.join(schedule.hint("merge"), ["key", "block"])
    mixture = mixture.withColumn("source_offset", col("block_start") + col("within"))
    mixture = mixture.withColumn(
        "progress", try_divide(col("source_offset") + col("tokens") / 2, "budget")
    )
    return mixture.where("progress <= 1").select("row.*", *_PLACEMENT_COLUMNS)


def compute_source_weights(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return ``source``, ``n_tokens``, ``exponent``, ``weight`` and ``budget`` for each source that has tokens.

    Only distinct source sizes are collected to the driver; a corpus of ``t`` tokens has at most ``sqrt(2 t)`` of them.
    """
    totals = stored(
        docs.where("n_tokens > 0")
        .groupBy("source")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    histogram = totals.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    budget = sizes @ counts if config.budget is None else config.budget
    exponent = solve_mixing_exponent(sizes, counts, config) if len(sizes) else 1.0
    weight = F.pow("n_tokens", lit(exponent)) / float(counts @ sizes**exponent)
    return totals.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": F.round(weight * float(budget)).cast("long"),
        }
    )


def solve_mixing_exponent(
    sizes: np.ndarray, counts: np.ndarray, config: MixtureConfig
) -> float:
    """Return the exponent in [0, 1] that satisfies ``config``, given ``counts[i]`` sources of ``sizes[i]`` tokens.

    The entropy and the smallest source's epoch count both decrease as the exponent increases, so each constraint is
    solved by bisection.
    """
    budget = sizes @ counts if config.budget is None else config.budget
    if budget > config.max_epochs * (sizes @ counts):
        raise ValueError(
            f"{budget} tokens need more than {config.max_epochs} epochs of the whole corpus"
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -counts @ (weights(exponent) * np.log2(weights(exponent)))

    target = (
        entropy(1) + config.evenness * (entropy(0) - entropy(1))
        if config.entropy is None
        else config.entropy
    )
    min_for_entropy = _bisect_min_exponent(lambda exponent: entropy(exponent) <= target)
    min_for_epochs = _bisect_min_exponent(
        lambda exponent: (budget * weights(exponent) / sizes).max() <= config.max_epochs
    )
    return max(min_for_entropy, min_for_epochs)


def _bisect_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent that satisfies ``predicate``, or 1 if none does."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
