-- The numbers of the indicators that each row sets.
-- uses: level_codes
WITH ordered AS (
    SELECT *, list_position([
        'channel', 'marketing_campaign', 'loan_officer_id', 'employment_type', 'education', 'state',
        'loan_type', 'channel_loan_details', 'currency_code'
    ], column_name) AS column_no
    FROM level_codes
),
indicators AS (
    SELECT column_name, level, row_number() OVER (ORDER BY column_no, level) - 1 AS indicator
    FROM ordered
    WHERE column_no IS NOT NULL AND place > 0
)
SELECT
    batch,
    customer_id,
    (SELECT count(*) FROM indicators) AS width,
    coalesce(list(indicator ORDER BY indicator) FILTER (indicator IS NOT NULL), []) AS hot_positions
FROM category_cells
LEFT JOIN indicators USING (column_name, level)
GROUP BY row_id, batch, customer_id
