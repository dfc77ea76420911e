-- Loan size classes and their means.
-- uses: measured_customers
SELECT
    customer_id,
    ['very_low', 'low', 'medium', 'high', 'very_high'][loan_class] AS loan_amount_bin,
    IF(loan_class IS NULL, NULL, avg(credit_score) OVER (PARTITION BY loan_class))
        AS credit_score_loan_bin_mean,
    IF(loan_class IS NULL, NULL, avg(annual_income) OVER (PARTITION BY loan_class))
        AS annual_income_loan_bin_mean,
    IF(loan_class IS NULL, NULL, avg(debt_to_income_ratio) OVER (PARTITION BY loan_class))
        AS debt_to_income_ratio_loan_bin_mean
FROM measured_customers
