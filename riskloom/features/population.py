"""Population-level features that compare each customer with the whole portfolio."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from riskloom.features.derive import CompositeFeature, Features, build_feature_table
from riskloom.features.lending import measure
from riskloom.functions import sql
from riskloom.functions.arithmetic import mean_of_known, safe_divide
from riskloom.functions.categories import cross_categories
from riskloom.operators.distribution import describe_columns
from riskloom.operators.relative import (
    QUARTILES,
    equal_size_bin,
    figure,
    percentile_rank,
)
from riskloom.session import create_summary_table
from riskloom.storage.scratch import materialize

# Metrics that get a quartile label, a z-score and a percentile rank, respectively.
QUARTILE_COLUMNS = (
    "credit_score",
    "annual_income",
    "debt_to_income_ratio",
    "credit_utilization",
    "account_age",
)
ZSCORE_COLUMNS = (
    "credit_score",
    "annual_income",
    "monthly_income",
    "debt_to_income_ratio",
    "credit_utilization",
    "account_age",
    "loan_amount",
    "total_debt_amount",
)
RANK_COLUMNS = (
    *ZSCORE_COLUMNS,
    "total_credit_limit",
    "revolving_balance",
    "available_credit",
    "monthly_payment",
    "payment_to_income_ratio",
    "loan_to_annual_income",
)

# Each score is the mean of its components after min-max scaling over the portfolio.
RANGE_SCORE_COMPONENTS = {
    "debt_burden_score": (
        "debt_to_income_ratio",
        "debt_service_ratio",
        "payment_to_income_ratio",
        "credit_utilization",
    ),
    "credit_depth_score": (
        "account_age",
        "account_diversity_index",
        "oldest_account_age_months",
    ),
}

STATISTICS_SCHEMA = (
    "feature string, value_count bigint, mean_value double, std_value double, "
    "min_value double, max_value double, p25 double, p50 double, p75 double"
)


def _range_scores():
    for score, names in RANGE_SCORE_COMPONENTS.items():
        for name in names:
            yield f"_{name}_min", figure("min", measure(name))
            yield f"_{name}_max", figure("max", measure(name))
        scaled_exprs = [
            safe_divide(f"{measure(n)} - `_{n}_min`", f"`_{n}_max` - `_{n}_min`")
            for n in names
        ]
        yield score, CompositeFeature(scaled_exprs, mean_of_known)


def _zscores():
    for name in ZSCORE_COLUMNS:
        yield f"_{name}_mean", figure("mean", measure(name))
        yield f"_{name}_std", figure("std", measure(name))
        yield f"{name}_zscore", safe_divide(
            f"{measure(name)} - `_{name}_mean`", f"`_{name}_std`"
        )


def _quartile_labels():
    upper_bounds = {"Q1": "p25", "Q2": "median", "Q3": "p75", "Q4": "max"}
    for name in QUARTILE_COLUMNS:
        for bound in upper_bounds.values():
            yield f"_{name}_{bound}", figure(bound, measure(name))
        clauses = (
            f"WHEN {measure(name)} <= `_{name}_{bound}` THEN '{label}'"
            for label, bound in upper_bounds.items()
        )
        yield f"{name}_quartile", f"CASE {' '.join(clauses)} END"


PERCENTILE_RANKS = {
    f"{name}_rank_pct": percentile_rank(measure(name)) for name in RANK_COLUMNS
}
RANGE_SCORES = dict(_range_scores())
ZSCORES = dict(_zscores())
QUARTILE_LABELS = dict(_quartile_labels())

# Two adjacent deciles form exactly one quintile, so the credit/income cross needs no separate ranking.
DECILE_BINS = {
    "_score_decile": equal_size_bin("`credit_score`", "`customer_id`", 10),
    "_income_decile": equal_size_bin("`annual_income`", "`customer_id`", 10),
    "_debt_decile": equal_size_bin("`debt_to_income_ratio`", "`customer_id`", 10),
    "credit_score_bin_10": "concat('bin_', `_score_decile`)",
    "income_bin_10": "concat('income_bin_', `_income_decile`)",
    "dti_bin_10": "concat('dti_bin_', `_debt_decile`)",
    "credit_income_interaction": cross_categories(
        "`_score_decile` DIV 2", "`_income_decile` DIV 2"
    ),
}


def select_metrics(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select ``customer_id`` and the named metrics, skipping any whose input columns are missing."""
    return build_feature_table(df, {name: measure(name) for name in names})


def compute_training_statistics(df: DataFrame, *, quartiles: bool = True) -> DataFrame:
    """Compute the training-set summary statistics needed for scoring, one row per z-scored metric."""
    metrics_df = select_metrics(df, ZSCORE_COLUMNS).drop("customer_id")
    quantiles = dict(zip(("p25", "p50", "p75"), QUARTILES)) if quartiles else {}
    stats_by_column = describe_columns(
        materialize(metrics_df) if quartiles else metrics_df, quantiles
    )
    records = [{"feature": name, **stats} for name, stats in stats_by_column.items()]
    return create_summary_table(df.sparkSession, records, STATISTICS_SCHEMA)


def build_training_zscores(statistics: Iterable[Mapping]) -> Features:
    """Build z-score features from the output of ``compute_training_statistics``, independent of the current batch."""
    stats_by_feature = {stats["feature"]: stats for stats in statistics}
    return {
        f"{name}_zscore": safe_divide(
            f"{measure(name)} - {sql.double(stats_by_feature[name]['mean_value'])}",
            sql.double(stats_by_feature[name]["std_value"]),
        )
        for name in ZSCORE_COLUMNS
        if name in stats_by_feature
    }
