-- The base, income, loan and cross features of feature set v2.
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
    IF(loan_to_value_ratio > 0.8, 1, 0) AS high_ltv_loan,
    IF(state IS NULL, NULL, avg(annual_income) OVER (PARTITION BY state)) AS annual_income_state_mean,
    IF(state IS NULL, NULL, median(annual_income) OVER (PARTITION BY state)) AS annual_income_state_median,
    IF(state IS NULL, NULL, stddev_samp(annual_income) OVER (PARTITION BY state)) AS annual_income_state_std,
    IF(state IS NULL, NULL, min(annual_income) OVER (PARTITION BY state)) AS annual_income_state_min,
    IF(state IS NULL, NULL, max(annual_income) OVER (PARTITION BY state)) AS annual_income_state_max,
    IF(state IS NULL, NULL, quantile_cont(annual_income, 0.25) OVER (PARTITION BY state))
        AS annual_income_state_p25,
    IF(state IS NULL, NULL, quantile_cont(annual_income, 0.75) OVER (PARTITION BY state))
        AS annual_income_state_p75,
    annual_income - annual_income_state_mean AS annual_income_dist_from_state_mean,
    annual_income - annual_income_state_median AS annual_income_dist_from_state_median,
    IF(state IS NULL, NULL, avg(loan_amount) OVER (PARTITION BY state)) AS loan_amount_state_mean,
    IF(state IS NULL, NULL, median(loan_amount) OVER (PARTITION BY state)) AS loan_amount_state_median,
    IF(state IS NULL, NULL, stddev_samp(loan_amount) OVER (PARTITION BY state)) AS loan_amount_state_std,
    IF(state IS NULL, NULL, min(loan_amount) OVER (PARTITION BY state)) AS loan_amount_state_min,
    IF(state IS NULL, NULL, max(loan_amount) OVER (PARTITION BY state)) AS loan_amount_state_max,
    IF(state IS NULL, NULL, quantile_cont(loan_amount, 0.25) OVER (PARTITION BY state))
        AS loan_amount_state_p25,
    IF(state IS NULL, NULL, quantile_cont(loan_amount, 0.75) OVER (PARTITION BY state))
        AS loan_amount_state_p75,
    loan_amount - loan_amount_state_mean AS loan_amount_dist_from_state_mean,
    loan_amount - loan_amount_state_median AS loan_amount_dist_from_state_median,
    IF(employment_type IS NULL, NULL, avg(annual_income) OVER (PARTITION BY employment_type))
        AS annual_income_emp_mean,
    IF(employment_type IS NULL, NULL, median(annual_income) OVER (PARTITION BY employment_type))
        AS annual_income_emp_median,
    IF(employment_type IS NULL, NULL, stddev_samp(annual_income) OVER (PARTITION BY employment_type))
        AS annual_income_emp_std,
    annual_income - annual_income_emp_mean AS annual_income_dist_from_emp_mean,
    IF(score_band IS NULL, NULL, avg(annual_income) OVER (PARTITION BY score_band))
        AS annual_income_credit_bin_mean,
    IF(score_band IS NULL, NULL, median(annual_income) OVER (PARTITION BY score_band))
        AS annual_income_credit_bin_median,
    IF(score_band IS NULL, NULL, avg(loan_amount) OVER (PARTITION BY score_band))
        AS loan_amount_credit_bin_mean,
    IF(score_band IS NULL, NULL, median(loan_amount) OVER (PARTITION BY score_band))
        AS loan_amount_credit_bin_median,
    ['very_low', 'low', 'medium', 'high', 'very_high'][loan_class] AS loan_amount_bin,
    IF(loan_class IS NULL, NULL, avg(annual_income) OVER (PARTITION BY loan_class))
        AS annual_income_loan_bin_mean,
    IF(annual_income <= -1, NULL, ln(1 + coalesce(annual_income, 0))) AS annual_income_log,
    sqrt(greatest(annual_income, 0)) AS annual_income_sqrt,
    pow(coalesce(annual_income, 0), 2) AS annual_income_squared,
    cbrt(greatest(annual_income, 0)) AS annual_income_cbrt,
    IF(loan_amount <= -1, NULL, ln(1 + coalesce(loan_amount, 0))) AS loan_amount_log,
    sqrt(greatest(loan_amount, 0)) AS loan_amount_sqrt,
    pow(coalesce(loan_amount, 0), 2) AS loan_amount_squared,
    cbrt(greatest(loan_amount, 0)) AS loan_amount_cbrt,
    nullif(coalesce(state, 'nan') || '_' || coalesce(employment_type, 'nan'), 'nan_nan')
        AS state_employment_interaction,
    nullif(coalesce(state, 'nan') || '_' || coalesce(score_band, 'nan'), 'nan_nan')
        AS state_credit_bin_interaction
FROM measured_customers
