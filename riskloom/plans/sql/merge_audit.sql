-- What each source loses or multiplies, from actually running the joins.
WITH RECURSIVE keys AS (
    SELECT 'application_metadata' AS dataset, 1 AS join_step, customer_ref AS customer_id FROM application_metadata
    UNION ALL SELECT 'credit_history', 2, customer_number FROM credit_history
    UNION ALL SELECT 'demographics', 3, cust_id FROM demographics
    UNION ALL SELECT 'financial_ratios', 4, cust_num FROM financial_ratios
    UNION ALL SELECT 'geographic_data', 5, id FROM geographic_data
    UNION ALL SELECT 'loan_details', 6, customer_id FROM loan_details
),
merged AS (
    SELECT join_step, customer_id FROM keys WHERE join_step = 1 AND customer_id IS NOT NULL
    UNION ALL
    SELECT keys.join_step, keys.customer_id
    FROM merged JOIN keys ON keys.customer_id = merged.customer_id AND keys.join_step = merged.join_step + 1
),
customers AS (
    SELECT join_step, customer_id, count(*) AS copies FROM keys WHERE customer_id IS NOT NULL GROUP BY ALL
),
applicants AS (
    SELECT customer_id FROM customers WHERE join_step = 1
),
sources AS (
    SELECT
        dataset,
        join_step,
        count(*) AS row_count,
        count(*) - count(customer_id) AS null_key_rows,
        count(DISTINCT customer_id) AS customer_count,
        count(DISTINCT customer_id) FILTER (customer_id IN (FROM applicants)) AS applicant_count
    FROM keys
    GROUP BY ALL
)
SELECT
    * EXCLUDE (applicant_count),
    (SELECT count(*) FROM customers WHERE join_step = sources.join_step AND copies > 1) AS repeated_customers,
    (SELECT count(*) FROM applicants) - applicant_count AS missing_applicants,
    customer_count - applicant_count AS stray_customers,
    (SELECT count(*) FROM merged WHERE join_step = sources.join_step) AS merged_rows,
    (SELECT count(DISTINCT customer_id) FROM merged WHERE join_step = sources.join_step) AS merged_customers
FROM sources
