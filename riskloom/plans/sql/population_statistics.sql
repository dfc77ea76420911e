-- Z-scores, quartile labels and distances from group medians.
-- uses: measured_customers
SELECT
    customer_id,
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
