-- One row per row of both batches and numeric column, filled and standardized as in training.
-- uses: both_batches
WITH cells AS (
    SELECT row_id, batch, customer_id, column_name, value
    FROM both_batches UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        application_hour, application_day_of_week, account_open_year, num_login_sessions, has_mobile_app,
        paperless_billing, credit_score, num_credit_accounts, num_delinquencies_2yrs, num_inquiries_6mo,
        recent_inquiry_count, oldest_credit_line_age, oldest_account_age_months, account_diversity_index,
        age, annual_income, employment_length, monthly_income, existing_monthly_debt, monthly_payment,
        revolving_balance, credit_usage_amount, available_credit, total_monthly_debt_payment,
        annual_debt_payment, total_debt_amount, monthly_free_cash_flow, total_credit_limit,
        debt_to_income_ratio, debt_service_ratio, payment_to_income_ratio, credit_utilization,
        loan_to_annual_income, regional_unemployment_rate, regional_median_income, regional_median_rent,
        housing_price_index, cost_of_living_index, loan_amount, loan_term, loan_to_value_ratio
    ))
),
filled AS (
    SELECT * REPLACE (
        coalesce(value, median(value) FILTER (batch = 'train') OVER (PARTITION BY column_name), 0) AS value
    )
    FROM cells
),
moments AS (
    SELECT column_name, avg(value) AS centre, IF(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM filled
    WHERE batch = 'train'
    GROUP BY column_name
)
SELECT row_id, batch, customer_id, 'num__' || column_name AS feature, (value - centre) / spread AS value
FROM filled
JOIN moments USING (column_name)
