"""Log, root, square and interaction features that reduce skew and capture nonlinear relationships."""

from riskloom.functions.arithmetic import positive_or_zero

# Columns to log-transform, columns to square-root-transform, and pairs for squared and interaction terms.
LOG_COLUMNS = (
    "loan_amount",
    "annual_income",
    "total_debt_amount",
    "total_credit_limit",
    "monthly_income",
)
SQRT_COLUMNS = (
    "debt_to_income_ratio",
    "credit_utilization",
    "num_credit_accounts",
    "oldest_credit_line_age",
    "employment_length",
)
INTERACTION_PAIRS = (
    ("credit_score", "debt_to_income_ratio"),
    ("annual_income", "loan_amount"),
    ("credit_utilization", "num_credit_accounts"),
    ("age", "employment_length"),
)

# Columns that get all four power transforms.
POWER_TRANSFORM_COLUMNS = (
    "annual_income",
    "monthly_income",
    "loan_amount",
    "total_debt_amount",
    "total_credit_limit",
    "revolving_balance",
    "available_credit",
    "monthly_payment",
    "credit_score",
)


def _skew_and_polynomial_terms():
    for name in LOG_COLUMNS:
        yield f"{name}_log", f"log1p({positive_or_zero(f'`{name}`')})"
    for name in SQRT_COLUMNS:
        yield f"{name}_sqrt", f"sqrt({positive_or_zero(f'`{name}`')})"
    for first, second in INTERACTION_PAIRS:
        yield f"{first}_squared", f"pow(`{first}`, 2)"
        yield f"{first}_times_{second}", f"double(`{first}`) * `{second}`"


def _power_transforms():
    for name in POWER_TRANSFORM_COLUMNS:
        value = f"coalesce(`{name}`, 0D)"
        yield f"{name}_log", f"log1p({value})"
        yield f"{name}_sqrt", f"sqrt({positive_or_zero(value)})"
        yield f"{name}_squared", f"pow({value}, 2)"
        yield f"{name}_cbrt", f"cbrt({positive_or_zero(value)})"


SKEW_AND_POLYNOMIAL_TERMS = dict(_skew_and_polynomial_terms())
POWER_TRANSFORMS = dict(_power_transforms())
