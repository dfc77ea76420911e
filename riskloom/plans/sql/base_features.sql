-- The features that all sets share.
-- uses: measured_customers
SELECT
    customer_id,
    account_age,
    sin(2 * pi() * application_hour / 24) AS application_hour_sin,
    cos(2 * pi() * application_hour / 24) AS application_hour_cos,
    IF(application_day_of_week >= 5, 1, 0) AS is_weekend,
    annual_income / nullif(regional_median_income, 0) AS income_to_regional_median_ratio,
    existing_monthly_debt / nullif(total_credit_limit, 0) AS debt_to_credit_limit_ratio,
    score_band AS credit_score_bin,
    num_inquiries_6mo + recent_inquiry_count AS total_inquiries,
    coalesce(num_login_sessions, 0) + coalesce(has_mobile_app, 0) + coalesce(paperless_billing, 0)
        AS engagement_score,
    IF(regional_unemployment_rate > 5, 1, 0) AS high_unemployment_region,
    IF(cost_of_living_index > 100, 1, 0) AS high_cost_area,
    IF(loan_term = 0, 1, 0) AS is_revolving_credit,
    IF(loan_to_value_ratio > 0.8, 1, 0) AS high_ltv_loan
FROM measured_customers
