-- The cleaned training rows and new applications, numbered, with their bands.
-- uses: clean_customers, clean_new_applications
SELECT
    row_number() OVER () AS row_id,
    *,
    CASE
        WHEN credit_score <= 0 THEN NULL
        WHEN credit_score <= 580 THEN 'poor'
        WHEN credit_score <= 670 THEN 'fair'
        WHEN credit_score <= 740 THEN 'good'
        WHEN credit_score <= 850 THEN 'excellent'
    END AS credit_score_bin,
    CASE
        WHEN annual_income <= 0 THEN NULL
        WHEN annual_income <= 30000 THEN 'very_low'
        WHEN annual_income <= 50000 THEN 'low'
        WHEN annual_income <= 75000 THEN 'medium'
        WHEN annual_income <= 100000 THEN 'high'
        WHEN annual_income > 100000 THEN 'very_high'
    END AS income_category,
    CASE
        WHEN loan_amount <= 0 THEN NULL
        WHEN loan_amount <= 10000 THEN 'small'
        WHEN loan_amount <= 25000 THEN 'medium'
        WHEN loan_amount <= 50000 THEN 'large'
        WHEN loan_amount <= 100000 THEN 'very_large'
        WHEN loan_amount > 100000 THEN 'huge'
    END AS loan_amount_category
FROM (
    SELECT 'train' AS batch, * FROM clean_customers
    UNION ALL BY NAME
    SELECT 'new' AS batch, * FROM clean_new_applications
)
