"""Catalog of the lender's tables: column names, data types and customer keys."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

LABEL = "default_label"

# Identifier and label columns, which are never used as features.
IDS_AND_LABEL = ("customer_id", "application_id", LABEL)

# Maps column names to their aliases in exported files.
EXPORT_NAMES = {LABEL: "default"}

# Amounts from the data provider, delivered as currency-formatted strings.
FINANCIAL_AMOUNTS = (
    "monthly_income",
    "existing_monthly_debt",
    "monthly_payment",
    "revolving_balance",
    "credit_usage_amount",
    "available_credit",
    "total_monthly_debt_payment",
    "annual_debt_payment",
    "total_debt_amount",
    "monthly_free_cash_flow",
    "total_credit_limit",
)
MONEY_COLUMNS = ("annual_income", "loan_amount", *FINANCIAL_AMOUNTS)

# Ratios precomputed by the data provider.
PROVIDER_RATIOS = (
    "debt_to_income_ratio",
    "debt_service_ratio",
    "payment_to_income_ratio",
    "credit_utilization",
    "loan_to_annual_income",
)

# Metrics for the customer's region, delivered as numeric strings.
REGIONAL_METRICS = (
    "regional_unemployment_rate",
    "regional_median_income",
    "regional_median_rent",
    "housing_price_index",
    "cost_of_living_index",
)


@dataclass(frozen=True)
class Table:
    """A table definition. ``keys`` lists the candidate customer key columns in order of preference."""

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The table schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def key_among(self, columns: Iterable[str]) -> str:
        """Return the first candidate customer key that is present in ``columns``."""
        available_columns = set(columns)
        for key in self.keys:
            if key in available_columns:
                return key
        raise ValueError(
            f"{self.name} has no customer key; expected one of {self.keys}"
        )


_APPLICATION_COLUMNS = {
    "row_no": "bigint",
    "customer_ref": "bigint",
    "application_id": "bigint",
    "application_hour": "bigint",
    "application_day_of_week": "bigint",
    "account_open_year": "bigint",
    "channel": "string",
    "num_login_sessions": "bigint",
    "has_mobile_app": "bigint",
    "paperless_billing": "bigint",
    "referral_code": "string",
    "marketing_campaign": "string",
    "loan_officer_id": "string",
    "random_noise_1": "double",
}
_APPLICATION_KEYS = ("customer_ref", "application_id")

APPLICATIONS = Table(
    "application_metadata", {**_APPLICATION_COLUMNS, LABEL: "bigint"}, _APPLICATION_KEYS
)
NEW_APPLICATIONS = Table(
    "new_applications",
    {**_APPLICATION_COLUMNS, "submitted_at": "timestamp"},
    _APPLICATION_KEYS,
)
CREDIT_HISTORY = Table(
    "credit_history",
    {
        "customer_number": "bigint",
        "credit_score": "bigint",
        "num_credit_accounts": "bigint",
        "num_delinquencies_2yrs": "bigint",
        "num_inquiries_6mo": "bigint",
        "recent_inquiry_count": "bigint",
        "oldest_credit_line_age": "double",
        "oldest_account_age_months": "double",
        "account_diversity_index": "double",
    },
    ("customer_number",),
)
DEMOGRAPHICS = Table(
    "demographics",
    {
        "row_no": "bigint",
        "cust_id": "bigint",
        "age": "bigint",
        "annual_income": "string",
        "employment_type": "string",
        "employment_length": "double",
        "education": "string",
    },
    ("cust_id",),
)
FINANCIAL_RATIOS = Table(
    "financial_ratios",
    {
        "cust_num": "bigint",
        **dict.fromkeys(FINANCIAL_AMOUNTS, "string"),
        **dict.fromkeys(PROVIDER_RATIOS, "double"),
    },
    ("cust_num",),
)
GEOGRAPHIC_DATA = Table(
    "geographic_data",
    {
        "id": "bigint",
        "state": "string",
        **dict.fromkeys(REGIONAL_METRICS, "string"),
        "previous_zip_code": "string",
    },
    ("id",),
)
LOAN_DETAILS = Table(
    "loan_details",
    {
        "customer_id": "bigint",
        "loan_type": "string",
        "loan_amount": "string",
        "loan_term": "bigint",
        "loan_to_value_ratio": "double",
        "channel": "string",
        "currency_code": "string",
    },
    ("customer_id",),
)

# Customer-level sources, in the order they are joined to the applications.
CUSTOMER_SOURCES = (
    CREDIT_HISTORY,
    DEMOGRAPHICS,
    FINANCIAL_RATIOS,
    GEOGRAPHIC_DATA,
    LOAN_DETAILS,
)
TRAINING_SOURCES = (APPLICATIONS, *CUSTOMER_SOURCES)

MODEL_SCORES = Table(
    "model_scores",
    {
        "customer_id": "bigint",
        "model_key": "string",
        "split_name": "string",
        "fold": "int",
        "score": "double",
        "scored_at": "timestamp",
    },
)
INTAKE_FILES = Table(
    "intake_files",
    {
        "file_id": "bigint",
        "dataset": "string",
        "sent_at": "timestamp",
        "file_text": "string",
    },
)
EXPORT_FILES = Table(
    "export_files", {"file_id": "bigint", "dataset": "string", "file_text": "string"}
)
FEATURE_LISTS = Table(
    "feature_lists",
    {"feature_set": "string", "line_no": "bigint", "feature_name": "string"},
)
