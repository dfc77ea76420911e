-- The cleaned customers with the account age, bands and loan class that several features share.
-- uses: clean_customers
SELECT
    *,
    2025 - account_open_year AS account_age,
    CASE
        WHEN credit_score <= 0 THEN NULL
        WHEN credit_score <= 580 THEN 'poor'
        WHEN credit_score <= 670 THEN 'fair'
        WHEN credit_score <= 740 THEN 'good'
        WHEN credit_score <= 850 THEN 'excellent'
    END AS score_band,
    CASE
        WHEN annual_income <= 0 THEN NULL
        WHEN annual_income <= 30000 THEN 'very_low'
        WHEN annual_income <= 50000 THEN 'low'
        WHEN annual_income <= 75000 THEN 'medium'
        WHEN annual_income <= 100000 THEN 'high'
        WHEN annual_income > 100000 THEN 'very_high'
    END AS income_band,
    CASE
        WHEN loan_amount <= 0 THEN NULL
        WHEN loan_amount <= 10000 THEN 'small'
        WHEN loan_amount <= 25000 THEN 'medium'
        WHEN loan_amount <= 50000 THEN 'large'
        WHEN loan_amount <= 100000 THEN 'very_large'
        WHEN loan_amount > 100000 THEN 'huge'
    END AS loan_band,
    IF(loan_amount IS NULL, NULL, greatest(1, ceil(
        5 * (rank() OVER (ORDER BY loan_amount NULLS LAST, customer_id) - 1)
        / greatest(count(loan_amount) OVER () - 1, 1)
    )))::INT AS loan_class
FROM clean_customers
