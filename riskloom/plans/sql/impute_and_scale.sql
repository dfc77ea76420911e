-- The standardized numeric columns of both batches.
-- uses: scaled_cells
SELECT * EXCLUDE (row_id)
FROM scaled_cells PIVOT (max(value) FOR feature IN (
    'num__application_hour', 'num__application_day_of_week', 'num__account_open_year',
    'num__num_login_sessions', 'num__has_mobile_app', 'num__paperless_billing', 'num__credit_score',
    'num__num_credit_accounts', 'num__num_delinquencies_2yrs', 'num__num_inquiries_6mo',
    'num__recent_inquiry_count', 'num__oldest_credit_line_age', 'num__oldest_account_age_months',
    'num__account_diversity_index', 'num__age', 'num__annual_income', 'num__employment_length',
    'num__monthly_income', 'num__existing_monthly_debt', 'num__monthly_payment',
    'num__revolving_balance', 'num__credit_usage_amount', 'num__available_credit',
    'num__total_monthly_debt_payment', 'num__annual_debt_payment', 'num__total_debt_amount',
    'num__monthly_free_cash_flow', 'num__total_credit_limit', 'num__debt_to_income_ratio',
    'num__debt_service_ratio', 'num__payment_to_income_ratio', 'num__credit_utilization',
    'num__loan_to_annual_income', 'num__regional_unemployment_rate', 'num__regional_median_income',
    'num__regional_median_rent', 'num__housing_price_index', 'num__cost_of_living_index',
    'num__loan_amount', 'num__loan_term', 'num__loan_to_value_ratio'
))
