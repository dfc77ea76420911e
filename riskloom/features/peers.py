"""Peer-group features that compare customers within a state, employment type, credit score band or loan size bin."""

from riskloom.features.lending import CREDIT_SCORE_BAND
from riskloom.operators.relative import equal_size_bin, figure, percentile_rank

STATE = "`state`"
EMPLOYMENT = "`employment_type`"

# Metrics used by most peer-group features, and the extended list for per-state statistics.
KEY_METRICS = ("credit_score", "annual_income", "debt_to_income_ratio")
STATE_METRICS = (
    "annual_income",
    "credit_score",
    "debt_to_income_ratio",
    "loan_amount",
    "total_debt_amount",
    "credit_utilization",
)

# Labels for the loan amount quintiles, in ascending order.
LOAN_BIN_LABELS = ("very_low", "low", "medium", "high", "very_high")


def _group_ranks():
    for name in ("annual_income", "credit_score", "debt_to_income_ratio"):
        yield f"{name}_rank_pct_by_state", percentile_rank(f"`{name}`", STATE)
    for name in ("annual_income", "debt_to_income_ratio"):
        yield f"{name}_rank_pct_by_employment", percentile_rank(f"`{name}`", EMPLOYMENT)


def _median_distances():
    for suffix, group_key, names in (
        ("state", STATE, ("annual_income", "credit_score")),
        ("emp", EMPLOYMENT, ("annual_income", "debt_to_income_ratio")),
    ):
        for name in names:
            yield f"_{name}_{suffix}_median", figure("median", f"`{name}`", group_key)
            yield f"{name}_dist_from_{suffix}_median", f"`{name}` - `_{name}_{suffix}_median`"


def _peer_zscores():
    for name in KEY_METRICS:
        deviation = f"(`{name}` - `{name}_state_mean`)"
        stddev = f"`_{name}_state_std`"
        yield f"{name}_state_mean", figure("mean", f"`{name}`", STATE)
        yield f"_{name}_state_std", figure("std", f"`{name}`", STATE)
        yield f"{name}_dist_from_state_mean", deviation
        yield f"{name}_state_zscore", f"IF({stddev} > 0, {deviation} / {stddev}, 0D)"
        yield f"{name}_emp_mean", figure("mean", f"`{name}`", EMPLOYMENT)
        yield f"{name}_vs_emp_mean", f"`{name}` - `{name}_emp_mean`"


def _state_statistics():
    for name in STATE_METRICS:
        for statistic in ("mean", "median", "std", "min", "max", "p25", "p75"):
            yield f"{name}_state_{statistic}", figure(statistic, f"`{name}`", STATE)
        for center in ("mean", "median"):
            yield f"{name}_dist_from_state_{center}", f"`{name}` - `{name}_state_{center}`"


def _segment_statistics():
    for name in ("annual_income", "debt_to_income_ratio", "credit_score"):
        for statistic in ("mean", "median", "std"):
            yield f"{name}_emp_{statistic}", figure(statistic, f"`{name}`", EMPLOYMENT)
        yield f"{name}_dist_from_emp_mean", f"`{name}` - `{name}_emp_mean`"
    yield "credit_score_bin_v2", CREDIT_SCORE_BAND
    for name in ("annual_income", "loan_amount", "debt_to_income_ratio"):
        for statistic in ("mean", "median"):
            yield f"{name}_credit_bin_{statistic}", figure(
                statistic, f"`{name}`", CREDIT_SCORE_BAND
            )


def _loan_bin_means():
    loan_bin_expr = (
        f"elt(`_loan_quintile` + 1, {', '.join(map(repr, LOAN_BIN_LABELS))})"
    )
    yield "_loan_quintile", equal_size_bin(
        "`loan_amount`", "`customer_id`", len(LOAN_BIN_LABELS)
    )
    yield "loan_amount_bin", loan_bin_expr
    for name in KEY_METRICS:
        yield f"{name}_loan_bin_mean", figure("mean", f"`{name}`", loan_bin_expr)


GROUP_RANKS = dict(_group_ranks())
MEDIAN_DISTANCES = dict(_median_distances())
PEER_ZSCORES = dict(_peer_zscores())
STATE_STATISTICS = dict(_state_statistics())
SEGMENT_STATISTICS = dict(_segment_statistics())
LOAN_BIN_MEANS = dict(_loan_bin_means())
