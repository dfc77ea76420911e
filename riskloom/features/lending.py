"""Row-wise lending features: time features, ratios, buckets and rule-based scores."""

from math import inf

from riskloom.features.derive import CompositeFeature
from riskloom.functions.arithmetic import clip_negative, bucketize, flag, safe_divide
from riskloom.functions.categories import cross_categories

# Reference year for computing account age.
AS_OF_YEAR = 2025

# Bucket labels mapped to their inclusive upper bounds.
CREDIT_SCORE_BANDS = {"poor": 580, "fair": 670, "good": 740, "excellent": 850}
INCOME_BANDS = {
    "very_low": 30_000,
    "low": 50_000,
    "medium": 75_000,
    "high": 100_000,
    "very_high": inf,
}
LOAN_AMOUNT_BANDS = {
    "small": 10_000,
    "medium": 25_000,
    "large": 50_000,
    "very_large": 100_000,
    "huge": inf,
}

ACCOUNT_AGE = f"try_subtract({AS_OF_YEAR}, `account_open_year`)"
CREDIT_SCORE_BAND = bucketize("`credit_score`", CREDIT_SCORE_BANDS)

# Components of the two rule-based scores, each scaled to [0, 1]. Risk components map to their weights.
RISK_WEIGHTS = {
    "(850D - `credit_score`) / 550": 0.30,
    "`debt_to_income_ratio` / 2": 0.25,
    "`credit_utilization`": 0.20,
    "`num_delinquencies_2yrs` / 2": 0.15,
    "`num_inquiries_6mo` / 5": 0.10,
}
STABILITY_COMPONENTS = (
    "`employment_length` / 10",
    "`oldest_credit_line_age` / 20",
    f"{ACCOUNT_AGE} / 10",
)


def measure(name: str) -> str:
    """Return the SQL expression for a metric: a cleaned column, or the derived ``account_age``."""
    return ACCOUNT_AGE if name == "account_age" else f"`{name}`"


def _null_safe_sum(counts: list[str]) -> str:
    return " + ".join(f"coalesce({count}, 0L)" for count in counts)


def _weighted_score(weights: dict[str, float]) -> str:
    """Return the weighted mean of the clipped components, scaled to 0-100. Null components default to 0.5."""
    terms = (
        f"IF({component} IS NULL, 0.5D, least(greatest({component}, 0D), 1D)) * {weight}D"
        for component, weight in weights.items()
    )
    return f"rint(({' + '.join(terms)}) / {sum(weights.values())}D * 100 * 100) / 100"


BASE = {
    "account_age": ACCOUNT_AGE,
    "application_hour_sin": "sin(2 * pi() * `application_hour` / 24)",
    "application_hour_cos": "cos(2 * pi() * `application_hour` / 24)",
    "is_weekend": flag("`application_day_of_week` >= 5"),
    "income_to_regional_median_ratio": safe_divide(
        "`annual_income`", "`regional_median_income`"
    ),
    "debt_to_credit_limit_ratio": safe_divide(
        "`existing_monthly_debt`", "`total_credit_limit`"
    ),
    "credit_score_bin": CREDIT_SCORE_BAND,
    "total_inquiries": "try_add(`num_inquiries_6mo`, `recent_inquiry_count`)",
    "engagement_score": CompositeFeature(
        ("`num_login_sessions`", "`has_mobile_app`", "`paperless_billing`"),
        _null_safe_sum,
    ),
    "high_unemployment_region": flag("`regional_unemployment_rate` > 5"),
    "high_cost_area": flag("`cost_of_living_index` > 100"),
    "is_revolving_credit": flag("`loan_term` = 0"),
    "high_ltv_loan": flag("`loan_to_value_ratio` > 0.8D"),
}

COST_RATIOS = {
    "income_to_regional_cost_adjusted": safe_divide(
        "`annual_income`", "`regional_median_income` * `cost_of_living_index` / 100"
    ),
    "available_credit_to_income_ratio": safe_divide(
        "`available_credit`", "`annual_income` / 12"
    ),
    "payment_to_available_credit_ratio": safe_divide(
        "`monthly_payment`", "`available_credit`"
    ),
}

TIMING = {
    "business_hours": flag("`application_hour` BETWEEN 9 AND 17"),
    "late_night_application": flag(
        "`application_hour` >= 22 OR `application_hour` <= 5"
    ),
    "mid_week": flag("`application_day_of_week` IN (1, 2, 3)"),
    "is_monday": flag("`application_day_of_week` = 0"),
    "new_account": flag(f"{ACCOUNT_AGE} <= 1"),
    "mature_account": flag(f"{ACCOUNT_AGE} >= 5"),
    "account_age_squared": f"pow({ACCOUNT_AGE}, 2)",
}

RULE_SCORES = {
    "composite_risk_score": CompositeFeature(
        RISK_WEIGHTS,
        lambda components: _weighted_score(
            {name: RISK_WEIGHTS[name] for name in components}
        ),
    ),
    "financial_stability_score": CompositeFeature(
        STABILITY_COMPONENTS,
        lambda components: _weighted_score(dict.fromkeys(components, 1.0)),
    ),
}

_OBLIGATIONS = "(`monthly_payment` + `existing_monthly_debt`)"
_OBLIGATION_RATIO = safe_divide(_OBLIGATIONS, "`monthly_income`")
_FREE_CASH_FLOW = f"(`monthly_income` - {_OBLIGATIONS})"
_LOAN_COST = "(`monthly_payment` * `loan_term`)"

REPAYMENT = {
    "total_monthly_obligations": _OBLIGATIONS,
    "total_obligation_ratio": _OBLIGATION_RATIO,
    "free_cash_flow": _FREE_CASH_FLOW,
    "free_cash_flow_pct": f"{safe_divide(_FREE_CASH_FLOW, '`monthly_income`')} * 100",
    "high_payment_stress": flag(f"{_OBLIGATION_RATIO} > 0.5D"),
    "total_loan_cost": _LOAN_COST,
    "total_interest_paid": clip_negative(f"{_LOAN_COST} - `loan_amount`"),
    "effective_interest_multiplier": safe_divide(_LOAN_COST, "`loan_amount`"),
}

_PAYMENT_CAPACITY = "(`monthly_income` - `monthly_payment`)"

# These overwrite the provider's precomputed values, which may be inconsistent with the underlying amounts.
RECOMPUTED_RATIOS = {
    "available_credit": clip_negative("`total_credit_limit` - `revolving_balance`"),
    "debt_to_income_ratio": safe_divide("`existing_monthly_debt`", "`monthly_income`"),
    "credit_utilization": safe_divide("`revolving_balance`", "`total_credit_limit`"),
}

CAPACITY = {
    "loan_to_income_ratio": safe_divide("`loan_amount`", "`annual_income` / 12"),
    "payment_capacity": _PAYMENT_CAPACITY,
    "payment_capacity_ratio": safe_divide(_PAYMENT_CAPACITY, "`monthly_income`"),
}

AMOUNT_CATEGORIES = {
    "income_category": bucketize("`annual_income`", INCOME_BANDS),
    "loan_amount_category": bucketize("`loan_amount`", LOAN_AMOUNT_BANDS),
}

CATEGORY_CROSSES = {
    "state_employment_interaction": cross_categories("`state`", "`employment_type`"),
    "state_credit_bin_interaction": cross_categories("`state`", CREDIT_SCORE_BAND),
}
