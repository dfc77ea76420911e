-- One row per new application and encoded feature.
-- uses: scaled_cells, level_codes
WITH cells AS (
    SELECT *
    FROM category_cells
    JOIN (SELECT DISTINCT column_name, level_count AS levels FROM level_codes) USING (column_name)
    LEFT JOIN level_codes USING (column_name, level)
    WHERE batch = 'new' AND column_name NOT IN ('credit_score_bin', 'income_category', 'loan_amount_category')
)
SELECT row_id, customer_id, feature, value AS feature_value FROM scaled_cells WHERE batch = 'new'
UNION ALL
SELECT row_id, customer_id, 'ord_education__education', coalesce(ordinal, -1)
FROM cells WHERE column_name = 'education'
UNION ALL
SELECT row_id, customer_id, 'cat_onehot__' || column_name || '_' || kept.level, (cells.level = kept.level)::INT
FROM cells JOIN level_codes AS kept USING (column_name)
WHERE column_name != 'education' AND levels <= 10 AND (levels != 2 OR kept.place = 1)
UNION ALL
SELECT
    row_id, customer_id, 'cat_target__' || column_name,
    coalesce(default_rate, (SELECT avg(default_label) FROM clean_customers))
FROM cells WHERE column_name != 'education' AND levels BETWEEN 11 AND 30
UNION ALL
SELECT row_id, customer_id, 'cat_freq__' || column_name, coalesce(share, 0)
FROM cells WHERE column_name != 'education' AND levels > 30
