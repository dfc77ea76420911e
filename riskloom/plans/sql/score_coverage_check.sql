-- Customers scored, missed and unknown per model and split.
WITH expected AS (
    SELECT split_name, count(DISTINCT customer_id) AS expected_customers FROM model_scores GROUP BY 1
),
grid AS (
    SELECT unnest((SELECT list(DISTINCT model_key) FROM model_scores)) AS model_key, * FROM expected
),
checked AS (
    SELECT *, IF(
        split_name = 'new',
        EXISTS (FROM new_applications WHERE customer_ref = customer_id),
        EXISTS (FROM application_metadata WHERE customer_ref = customer_id)
    ) AS is_known
    FROM model_scores
)
SELECT
    model_key,
    split_name,
    expected_customers,
    count(DISTINCT customer_id) AS scored_customers,
    expected_customers - scored_customers AS missing_customers,
    count(customer_id) - scored_customers AS surplus_rows,
    count(DISTINCT customer_id) FILTER (NOT is_known) AS unknown_customers,
    missing_customers = 0 AS is_complete
FROM grid
LEFT JOIN checked USING (model_key, split_name)
GROUP BY model_key, split_name, expected_customers
