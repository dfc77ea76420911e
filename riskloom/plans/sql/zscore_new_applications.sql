-- New applicants' measures as z-scores of the training rows.
-- uses: measured_customers, clean_new_applications
SELECT
    customer_id,
    (credit_score - (SELECT avg(credit_score) FROM measured_customers))
        / (SELECT nullif(stddev_samp(credit_score), 0) FROM measured_customers) AS credit_score_zscore,
    (annual_income - (SELECT avg(annual_income) FROM measured_customers))
        / (SELECT nullif(stddev_samp(annual_income), 0) FROM measured_customers) AS annual_income_zscore,
    (monthly_income - (SELECT avg(monthly_income) FROM measured_customers))
        / (SELECT nullif(stddev_samp(monthly_income), 0) FROM measured_customers) AS monthly_income_zscore,
    (debt_to_income_ratio - (SELECT avg(debt_to_income_ratio) FROM measured_customers))
        / (SELECT nullif(stddev_samp(debt_to_income_ratio), 0) FROM measured_customers)
        AS debt_to_income_ratio_zscore,
    (credit_utilization - (SELECT avg(credit_utilization) FROM measured_customers))
        / (SELECT nullif(stddev_samp(credit_utilization), 0) FROM measured_customers)
        AS credit_utilization_zscore,
    (2025 - account_open_year - (SELECT avg(account_age) FROM measured_customers))
        / (SELECT nullif(stddev_samp(account_age), 0) FROM measured_customers) AS account_age_zscore,
    (loan_amount - (SELECT avg(loan_amount) FROM measured_customers))
        / (SELECT nullif(stddev_samp(loan_amount), 0) FROM measured_customers) AS loan_amount_zscore,
    (total_debt_amount - (SELECT avg(total_debt_amount) FROM measured_customers))
        / (SELECT nullif(stddev_samp(total_debt_amount), 0) FROM measured_customers)
        AS total_debt_amount_zscore
FROM clean_new_applications
