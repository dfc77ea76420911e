-- Indicator arrays of the categories with few levels.
-- uses: level_codes
SELECT
    batch,
    customer_id,
    list((cells.level = codes.level)::INT ORDER BY place) FILTER (column_name = 'channel') AS channel_onehot,
    list((cells.level = codes.level)::INT ORDER BY place) FILTER (column_name = 'employment_type')
        AS employment_type_onehot,
    list((cells.level = codes.level)::INT ORDER BY place) FILTER (column_name = 'loan_type')
        AS loan_type_onehot,
    list((cells.level = codes.level)::INT ORDER BY place) FILTER (column_name = 'channel_loan_details')
        AS channel_loan_details_onehot,
    list((cells.level = codes.level)::INT ORDER BY place) FILTER (column_name = 'currency_code')
        AS currency_code_onehot
FROM category_cells AS cells
JOIN level_codes AS codes USING (column_name)
WHERE column_name IN ('channel', 'employment_type', 'loan_type', 'channel_loan_details', 'currency_code')
    AND (level_count != 2 OR place = 1)
GROUP BY row_id, batch, customer_id
