-- Positions of the ordered categories.
-- uses: level_codes
SELECT
    batch,
    customer_id,
    coalesce(max(ordinal) FILTER (column_name = 'education'), -1)::INT AS education_code,
    coalesce(max(ordinal) FILTER (column_name = 'credit_score_bin'), -1)::INT AS credit_score_bin_code,
    coalesce(max(ordinal) FILTER (column_name = 'income_category'), -1)::INT AS income_category_code,
    coalesce(max(ordinal) FILTER (column_name = 'loan_amount_category'), -1)::INT
        AS loan_amount_category_code
FROM category_cells
LEFT JOIN level_codes USING (column_name, level)
GROUP BY row_id, batch, customer_id
