-- The columns that feature set v1 adds.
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
    CASE WHEN credit_score IS NOT NULL THEN
        (rank() OVER (ORDER BY credit_score) + count(*) OVER (ORDER BY credit_score))
        / 2 / count(credit_score) OVER ()
    END AS credit_score_rank_pct,
    CASE WHEN annual_income IS NOT NULL THEN
        (rank() OVER (ORDER BY annual_income) + count(*) OVER (ORDER BY annual_income))
        / 2 / count(annual_income) OVER ()
    END AS annual_income_rank_pct,
    CASE WHEN monthly_income IS NOT NULL THEN
        (rank() OVER (ORDER BY monthly_income) + count(*) OVER (ORDER BY monthly_income))
        / 2 / count(monthly_income) OVER ()
    END AS monthly_income_rank_pct,
    CASE WHEN debt_to_income_ratio IS NOT NULL THEN
        (rank() OVER (ORDER BY debt_to_income_ratio) + count(*) OVER (ORDER BY debt_to_income_ratio))
        / 2 / count(debt_to_income_ratio) OVER ()
    END AS debt_to_income_ratio_rank_pct,
    CASE WHEN credit_utilization IS NOT NULL THEN
        (rank() OVER (ORDER BY credit_utilization) + count(*) OVER (ORDER BY credit_utilization))
        / 2 / count(credit_utilization) OVER ()
    END AS credit_utilization_rank_pct,
    CASE WHEN account_age IS NOT NULL THEN
        (rank() OVER (ORDER BY account_age) + count(*) OVER (ORDER BY account_age))
        / 2 / count(account_age) OVER ()
    END AS account_age_rank_pct,
    CASE WHEN loan_amount IS NOT NULL THEN
        (rank() OVER (ORDER BY loan_amount) + count(*) OVER (ORDER BY loan_amount))
        / 2 / count(loan_amount) OVER ()
    END AS loan_amount_rank_pct,
    CASE WHEN total_debt_amount IS NOT NULL THEN
        (rank() OVER (ORDER BY total_debt_amount) + count(*) OVER (ORDER BY total_debt_amount))
        / 2 / count(total_debt_amount) OVER ()
    END AS total_debt_amount_rank_pct,
    CASE WHEN total_credit_limit IS NOT NULL THEN
        (rank() OVER (ORDER BY total_credit_limit) + count(*) OVER (ORDER BY total_credit_limit))
        / 2 / count(total_credit_limit) OVER ()
    END AS total_credit_limit_rank_pct,
    CASE WHEN revolving_balance IS NOT NULL THEN
        (rank() OVER (ORDER BY revolving_balance) + count(*) OVER (ORDER BY revolving_balance))
        / 2 / count(revolving_balance) OVER ()
    END AS revolving_balance_rank_pct,
    CASE WHEN available_credit IS NOT NULL THEN
        (rank() OVER (ORDER BY available_credit) + count(*) OVER (ORDER BY available_credit))
        / 2 / count(available_credit) OVER ()
    END AS available_credit_rank_pct,
    CASE WHEN monthly_payment IS NOT NULL THEN
        (rank() OVER (ORDER BY monthly_payment) + count(*) OVER (ORDER BY monthly_payment))
        / 2 / count(monthly_payment) OVER ()
    END AS monthly_payment_rank_pct,
    CASE WHEN payment_to_income_ratio IS NOT NULL THEN
        (rank() OVER (ORDER BY payment_to_income_ratio) + count(*) OVER (ORDER BY payment_to_income_ratio))
        / 2 / count(payment_to_income_ratio) OVER ()
    END AS payment_to_income_ratio_rank_pct,
    CASE WHEN loan_to_annual_income IS NOT NULL THEN
        (rank() OVER (ORDER BY loan_to_annual_income) + count(*) OVER (ORDER BY loan_to_annual_income))
        / 2 / count(loan_to_annual_income) OVER ()
    END AS loan_to_annual_income_rank_pct,
    CASE WHEN annual_income IS NOT NULL AND state IS NOT NULL THEN
        (rank() OVER (PARTITION BY state ORDER BY annual_income)
            + count(*) OVER (PARTITION BY state ORDER BY annual_income))
        / 2 / count(annual_income) OVER (PARTITION BY state)
    END AS annual_income_rank_pct_by_state,
    CASE WHEN credit_score IS NOT NULL AND state IS NOT NULL THEN
        (rank() OVER (PARTITION BY state ORDER BY credit_score)
            + count(*) OVER (PARTITION BY state ORDER BY credit_score))
        / 2 / count(credit_score) OVER (PARTITION BY state)
    END AS credit_score_rank_pct_by_state,
    CASE WHEN debt_to_income_ratio IS NOT NULL AND state IS NOT NULL THEN
        (rank() OVER (PARTITION BY state ORDER BY debt_to_income_ratio)
            + count(*) OVER (PARTITION BY state ORDER BY debt_to_income_ratio))
        / 2 / count(debt_to_income_ratio) OVER (PARTITION BY state)
    END AS debt_to_income_ratio_rank_pct_by_state,
    CASE WHEN annual_income IS NOT NULL AND employment_type IS NOT NULL THEN
        (rank() OVER (PARTITION BY employment_type ORDER BY annual_income)
            + count(*) OVER (PARTITION BY employment_type ORDER BY annual_income))
        / 2 / count(annual_income) OVER (PARTITION BY employment_type)
    END AS annual_income_rank_pct_by_employment,
    CASE WHEN debt_to_income_ratio IS NOT NULL AND employment_type IS NOT NULL THEN
        (rank() OVER (PARTITION BY employment_type ORDER BY debt_to_income_ratio)
            + count(*) OVER (PARTITION BY employment_type ORDER BY debt_to_income_ratio))
        / 2 / count(debt_to_income_ratio) OVER (PARTITION BY employment_type)
    END AS debt_to_income_ratio_rank_pct_by_employment,
    annual_income / nullif(regional_median_income * cost_of_living_index / 100, 0)
        AS income_to_regional_cost_adjusted,
    available_credit / nullif(annual_income / 12, 0) AS available_credit_to_income_ratio,
    monthly_payment / nullif(available_credit, 0) AS payment_to_available_credit_ratio,
    list_avg([
        (debt_to_income_ratio - min(debt_to_income_ratio) OVER ())
            / nullif(max(debt_to_income_ratio) OVER () - min(debt_to_income_ratio) OVER (), 0),
        (debt_service_ratio - min(debt_service_ratio) OVER ())
            / nullif(max(debt_service_ratio) OVER () - min(debt_service_ratio) OVER (), 0),
        (payment_to_income_ratio - min(payment_to_income_ratio) OVER ())
            / nullif(max(payment_to_income_ratio) OVER () - min(payment_to_income_ratio) OVER (), 0),
        (credit_utilization - min(credit_utilization) OVER ())
            / nullif(max(credit_utilization) OVER () - min(credit_utilization) OVER (), 0)
    ]) AS debt_burden_score,
    list_avg([
        (account_age - min(account_age) OVER ())
            / nullif(max(account_age) OVER () - min(account_age) OVER (), 0),
        (account_diversity_index - min(account_diversity_index) OVER ())
            / nullif(max(account_diversity_index) OVER () - min(account_diversity_index) OVER (), 0),
        (oldest_account_age_months - min(oldest_account_age_months) OVER ())
            / nullif(max(oldest_account_age_months) OVER () - min(oldest_account_age_months) OVER (), 0)
    ]) AS credit_depth_score,
    (credit_score - avg(credit_score) OVER ())
        / nullif(stddev_samp(credit_score) OVER (), 0) AS credit_score_zscore,
    (annual_income - avg(annual_income) OVER ())
        / nullif(stddev_samp(annual_income) OVER (), 0) AS annual_income_zscore,
    (monthly_income - avg(monthly_income) OVER ())
        / nullif(stddev_samp(monthly_income) OVER (), 0) AS monthly_income_zscore,
    (debt_to_income_ratio - avg(debt_to_income_ratio) OVER ())
        / nullif(stddev_samp(debt_to_income_ratio) OVER (), 0) AS debt_to_income_ratio_zscore,
    (credit_utilization - avg(credit_utilization) OVER ())
        / nullif(stddev_samp(credit_utilization) OVER (), 0) AS credit_utilization_zscore,
    (account_age - avg(account_age) OVER ())
        / nullif(stddev_samp(account_age) OVER (), 0) AS account_age_zscore,
    (loan_amount - avg(loan_amount) OVER ())
        / nullif(stddev_samp(loan_amount) OVER (), 0) AS loan_amount_zscore,
    (total_debt_amount - avg(total_debt_amount) OVER ())
        / nullif(stddev_samp(total_debt_amount) OVER (), 0) AS total_debt_amount_zscore,
    CASE
        WHEN credit_score <= quantile_cont(credit_score, 0.25) OVER () THEN 'Q1'
        WHEN credit_score <= quantile_cont(credit_score, 0.5) OVER () THEN 'Q2'
        WHEN credit_score <= quantile_cont(credit_score, 0.75) OVER () THEN 'Q3'
        WHEN credit_score IS NOT NULL THEN 'Q4'
    END AS credit_score_quartile,
    CASE
        WHEN annual_income <= quantile_cont(annual_income, 0.25) OVER () THEN 'Q1'
        WHEN annual_income <= quantile_cont(annual_income, 0.5) OVER () THEN 'Q2'
        WHEN annual_income <= quantile_cont(annual_income, 0.75) OVER () THEN 'Q3'
        WHEN annual_income IS NOT NULL THEN 'Q4'
    END AS annual_income_quartile,
    CASE
        WHEN debt_to_income_ratio <= quantile_cont(debt_to_income_ratio, 0.25) OVER () THEN 'Q1'
        WHEN debt_to_income_ratio <= quantile_cont(debt_to_income_ratio, 0.5) OVER () THEN 'Q2'
        WHEN debt_to_income_ratio <= quantile_cont(debt_to_income_ratio, 0.75) OVER () THEN 'Q3'
        WHEN debt_to_income_ratio IS NOT NULL THEN 'Q4'
    END AS debt_to_income_ratio_quartile,
    CASE
        WHEN credit_utilization <= quantile_cont(credit_utilization, 0.25) OVER () THEN 'Q1'
        WHEN credit_utilization <= quantile_cont(credit_utilization, 0.5) OVER () THEN 'Q2'
        WHEN credit_utilization <= quantile_cont(credit_utilization, 0.75) OVER () THEN 'Q3'
        WHEN credit_utilization IS NOT NULL THEN 'Q4'
    END AS credit_utilization_quartile,
    CASE
        WHEN account_age <= quantile_cont(account_age, 0.25) OVER () THEN 'Q1'
        WHEN account_age <= quantile_cont(account_age, 0.5) OVER () THEN 'Q2'
        WHEN account_age <= quantile_cont(account_age, 0.75) OVER () THEN 'Q3'
        WHEN account_age IS NOT NULL THEN 'Q4'
    END AS account_age_quartile,
    annual_income - IF(state IS NULL, NULL, median(annual_income) OVER (PARTITION BY state))
        AS annual_income_dist_from_state_median,
    credit_score - IF(state IS NULL, NULL, median(credit_score) OVER (PARTITION BY state))
        AS credit_score_dist_from_state_median,
    annual_income
        - IF(employment_type IS NULL, NULL, median(annual_income) OVER (PARTITION BY employment_type))
        AS annual_income_dist_from_emp_median,
    debt_to_income_ratio
        - IF(employment_type IS NULL, NULL, median(debt_to_income_ratio) OVER (PARTITION BY employment_type))
        AS debt_to_income_ratio_dist_from_emp_median
FROM measured_customers
