-- Figures of the employment type and the credit score band.
-- uses: measured_customers
SELECT
    customer_id,
    IF(employment_type IS NULL, NULL, avg(annual_income) OVER (PARTITION BY employment_type))
        AS annual_income_emp_mean,
    IF(employment_type IS NULL, NULL, median(annual_income) OVER (PARTITION BY employment_type))
        AS annual_income_emp_median,
    IF(employment_type IS NULL, NULL, stddev_samp(annual_income) OVER (PARTITION BY employment_type))
        AS annual_income_emp_std,
    annual_income - annual_income_emp_mean AS annual_income_dist_from_emp_mean,
    IF(employment_type IS NULL, NULL, avg(debt_to_income_ratio) OVER (PARTITION BY employment_type))
        AS debt_to_income_ratio_emp_mean,
    IF(employment_type IS NULL, NULL, median(debt_to_income_ratio) OVER (PARTITION BY employment_type))
        AS debt_to_income_ratio_emp_median,
    IF(employment_type IS NULL, NULL, stddev_samp(debt_to_income_ratio) OVER (PARTITION BY employment_type))
        AS debt_to_income_ratio_emp_std,
    debt_to_income_ratio - debt_to_income_ratio_emp_mean AS debt_to_income_ratio_dist_from_emp_mean,
    IF(employment_type IS NULL, NULL, avg(credit_score) OVER (PARTITION BY employment_type))
        AS credit_score_emp_mean,
    IF(employment_type IS NULL, NULL, median(credit_score) OVER (PARTITION BY employment_type))
        AS credit_score_emp_median,
    IF(employment_type IS NULL, NULL, stddev_samp(credit_score) OVER (PARTITION BY employment_type))
        AS credit_score_emp_std,
    credit_score - credit_score_emp_mean AS credit_score_dist_from_emp_mean,
    score_band AS credit_score_bin_v2,
    IF(score_band IS NULL, NULL, avg(annual_income) OVER (PARTITION BY score_band))
        AS annual_income_credit_bin_mean,
    IF(score_band IS NULL, NULL, median(annual_income) OVER (PARTITION BY score_band))
        AS annual_income_credit_bin_median,
    IF(score_band IS NULL, NULL, avg(loan_amount) OVER (PARTITION BY score_band))
        AS loan_amount_credit_bin_mean,
    IF(score_band IS NULL, NULL, median(loan_amount) OVER (PARTITION BY score_band))
        AS loan_amount_credit_bin_median,
    IF(score_band IS NULL, NULL, avg(debt_to_income_ratio) OVER (PARTITION BY score_band))
        AS debt_to_income_ratio_credit_bin_mean,
    IF(score_band IS NULL, NULL, median(debt_to_income_ratio) OVER (PARTITION BY score_band))
        AS debt_to_income_ratio_credit_bin_median
FROM measured_customers
