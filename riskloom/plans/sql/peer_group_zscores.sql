-- Distances from the means of state and employment type.
-- uses: measured_customers
SELECT
    customer_id,
    IF(state IS NULL, NULL, avg(credit_score) OVER (PARTITION BY state)) AS credit_score_state_mean,
    credit_score - credit_score_state_mean AS credit_score_dist_from_state_mean,
    IF(
        state IS NULL OR count(DISTINCT credit_score) OVER (PARTITION BY state) < 2,
        0,
        credit_score_dist_from_state_mean / stddev_samp(credit_score) OVER (PARTITION BY state)
    ) AS credit_score_state_zscore,
    IF(employment_type IS NULL, NULL, avg(credit_score) OVER (PARTITION BY employment_type))
        AS credit_score_emp_mean,
    credit_score - credit_score_emp_mean AS credit_score_vs_emp_mean,
    IF(state IS NULL, NULL, avg(annual_income) OVER (PARTITION BY state)) AS annual_income_state_mean,
    annual_income - annual_income_state_mean AS annual_income_dist_from_state_mean,
    IF(
        state IS NULL OR count(DISTINCT annual_income) OVER (PARTITION BY state) < 2,
        0,
        annual_income_dist_from_state_mean / stddev_samp(annual_income) OVER (PARTITION BY state)
    ) AS annual_income_state_zscore,
    IF(employment_type IS NULL, NULL, avg(annual_income) OVER (PARTITION BY employment_type))
        AS annual_income_emp_mean,
    annual_income - annual_income_emp_mean AS annual_income_vs_emp_mean,
    IF(state IS NULL, NULL, avg(debt_to_income_ratio) OVER (PARTITION BY state))
        AS debt_to_income_ratio_state_mean,
    debt_to_income_ratio - debt_to_income_ratio_state_mean AS debt_to_income_ratio_dist_from_state_mean,
    IF(
        state IS NULL OR count(DISTINCT debt_to_income_ratio) OVER (PARTITION BY state) < 2,
        0,
        debt_to_income_ratio_dist_from_state_mean / stddev_samp(debt_to_income_ratio) OVER (PARTITION BY state)
    ) AS debt_to_income_ratio_state_zscore,
    IF(employment_type IS NULL, NULL, avg(debt_to_income_ratio) OVER (PARTITION BY employment_type))
        AS debt_to_income_ratio_emp_mean,
    debt_to_income_ratio - debt_to_income_ratio_emp_mean AS debt_to_income_ratio_vs_emp_mean
FROM measured_customers
