"""Classification metrics for any number of models, splits and folds in one job.

Labels are first counted per distinct score, so tied scores take a single row. The counts are then partitioned into
equal-frequency ranges. Scores are only sorted within a range, and each group's final aggregation reads one row per range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.operators.distribution import Distribution, Measure
from riskloom.operators.frames import aggregate
from riskloom.operators.joins import join_lookup
from riskloom.operators.partitioning import repartition_by_row_count, aggregate_by_key
from riskloom.sources.catalog import LABEL
from riskloom.storage.scratch import materialize

THRESHOLD = 0.5
METRICS = (
    "auc_roc",
    "log_loss",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "tn",
    "fp",
    "fn",
    "tp",
)

# Binning by log odds separates scores clustered near 0 or 1 as well as it does mid-range scores.
BANDS_PER_LOG_ODDS = 128
_BAND_EXPR = f"floor(ln(greatest(score, 1e-300) / greatest(1 - score, 1e-300)) * {BANDS_PER_LOG_ODDS})"
_CLIPPED_SCORE_EXPR = "least(greatest(score, pow(2, -52)), 1 - pow(2, -52))"

# SQL expression for the per-row log loss of ``score``.
LOG_LOSS_EXPR = (
    f"-ln(IF({LABEL} = 1, {_CLIPPED_SCORE_EXPR}, 1 - {_CLIPPED_SCORE_EXPR}))"
)


def prediction_expr(score: str) -> str:
    """Return a SQL expression that thresholds a probability into a predicted label."""
    return f"IF({score} >= {THRESHOLD}D, 1, 0)"


def classification_metrics(
    scored: DataFrame, group_cols: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Compute ``customer_count`` and all ``METRICS`` of ``score`` against the label, per group.

    The AUC is exact, gives ties half credit, and is null for a single-class group. If the materialized ``source``
    of the scores is given, its row count determines how the label counts are partitioned. It needs no labels.
    """
    keys = [*group_cols, "score"]

    def count_labels(df: DataFrame) -> DataFrame:
        return aggregate(
            df, keys, positives=f"sum({LABEL})", negatives=f"sum(1 - {LABEL})"
        )

    label_counts = (
        count_labels(scored)
        if source is None
        else aggregate_by_key(scored, keys, count_labels, source=source)
    )
    distribution = Distribution(
        materialize(label_counts), [Measure("score")], group_cols
    )
    partitioned = repartition_by_row_count(
        distribution.ranged_values(["positives", "negatives"]),
        ["range_no", *group_cols],
        distribution.row_count,
    )
    range_window = f"PARTITION BY range_no, {', '.join(group_cols)} ORDER BY value ROWS UNBOUNDED PRECEDING"
    negatives_below = f"sum(negatives) OVER ({range_window}) - negatives / 2"
    ranges = aggregate(
        partitioned.selectExpr(
            "*", "value AS score", f"{negatives_below} AS outranked"
        ),
        [*group_cols, "range_no"],
        positives="sum(positives)",
        negatives="sum(negatives)",
        ordered_pairs="sum(positives * outranked)",
        loss=f"-sum(positives * ln({_CLIPPED_SCORE_EXPR}) + negatives * ln(1 - {_CLIPPED_SCORE_EXPR}))",
        tp=f"sum(positives * {prediction_expr('score')})",
        fp=f"sum(negatives * {prediction_expr('score')})",
    )
    return compute_metrics_from_ranges(ranges, group_cols)


def compute_metrics_from_ranges(
    ranges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``customer_count`` and all ``METRICS`` per group from one row per ``range_no``, numbered by ascending score.

    Each row holds the range's ``positives``, ``negatives``, ``ordered_pairs``, total ``loss``, ``tp`` and ``fp``.
    """
    totals = _aggregate_ranges(
        ranges, group_cols, loss="sum(loss)", tp="sum(tp)", fp="sum(fp)"
    )
    return totals.selectExpr(
        *group_cols,
        "positives + negatives AS customer_count",
        "auc AS auc_roc",
        "loss / (positives + negatives) AS log_loss",
        "(tp + negatives - fp) / (positives + negatives) AS accuracy",
        "coalesce(try_divide(tp, tp + fp), 0D) AS precision",
        "coalesce(try_divide(tp, positives), 0D) AS recall",
        "coalesce(try_divide(2 * tp, tp + fp + positives), 0D) AS f1",
        "negatives - fp AS tn",
        "fp",
        "positives - tp AS fn",
        "tp",
    )


def mean_over_folds(fold_metrics: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``fold_count`` and the unweighted mean of every metric. The mean AUC ignores folds with a null AUC."""
    mean_exprs = {name: f"avg({name})" for name in METRICS}
    # Decimal sums don't depend on the order of the folds, so equally good models tie exactly.
    mean_exprs["auc_roc"] = "double(avg(CAST(auc_roc AS DECIMAL(21, 20))))"
    return aggregate(fold_metrics, group_cols, fold_count="int(count(1))", **mean_exprs)


def approximate_auc(
    scored: DataFrame, group_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and an ``approx_auc`` within ``tolerance`` of the exact AUC.

    Only a histogram is shuffled, and pairs in the same bin count as ties. Those pairs bound the error, and
    groups whose bound exceeds the tolerance fall back to the exact AUC.
    """
    positives = f"sum({LABEL})"
    negatives = f"sum(1 - {LABEL})"
    histogram = aggregate(
        scored.selectExpr("*", f"{_BAND_EXPR} AS range_no"),
        [*group_cols, "range_no"],
        positives=positives,
        negatives=negatives,
        ordered_pairs=f"{positives} / 2 * {negatives}",
        is_mixed="min(score) < max(score)",
    )
    estimates = materialize(
        _aggregate_ranges(
            histogram, group_cols, doubt="sum(IF(is_mixed, ordered_pairs, 0D))"
        )
    )
    within_tolerance = f"doubt <= {tolerance}D * positives * negatives"
    approx_metrics = estimates.where(within_tolerance).selectExpr(
        *group_cols, "positives", "negatives", "auc AS approx_auc"
    )
    fallback_groups = estimates.where(f"NOT {within_tolerance}").select(*group_cols)
    if fallback_groups.isEmpty():
        return approx_metrics
    exact_metrics = classification_metrics(
        join_lookup(scored, fallback_groups, group_cols, "inner", stored=True),
        group_cols,
    )
    return approx_metrics.union(
        exact_metrics.selectExpr(*group_cols, "tp + fn", "tn + fp", "auc_roc")
    )


def _aggregate_ranges(
    ranges: DataFrame, group_cols: Sequence[str], **agg_exprs: str
) -> DataFrame:
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY range_no ROWS UNBOUNDED PRECEDING"
    with_negatives_below = ranges.selectExpr(
        "*", f"double(sum(negatives) OVER ({window}) - negatives) AS outranked"
    )
    return aggregate(
        with_negatives_below,
        group_cols,
        positives="sum(positives)",
        negatives="sum(negatives)",
        auc="try_divide(sum(ordered_pairs + positives * outranked), double(sum(positives)) * sum(negatives))",
        **agg_exprs,
    )
