-- The scaled numbers and the matching indicators of every new applicant, with their places among all features.
-- uses: scaled_cells, level_codes
WITH numbers AS (
    SELECT 'num__' || name AS feature, row_number() OVER (ORDER BY column_no) - 1 AS feature_position
    FROM (SELECT column_name AS name, row_number() OVER () AS column_no FROM (DESCRIBE FROM clean_customers))
    WHERE 'num__' || name IN (SELECT feature FROM scaled_cells)
),
ordered AS (
    SELECT *, list_position([
        'channel', 'marketing_campaign', 'loan_officer_id', 'employment_type', 'education', 'state',
        'loan_type', 'channel_loan_details', 'currency_code'
    ], column_name) AS column_no
    FROM level_codes
),
indicators AS (
    SELECT
        column_name,
        level,
        'cat__' || column_name || '_' || level AS feature,
        (SELECT count(*) FROM numbers) + row_number() OVER (ORDER BY column_no, level) - 1 AS feature_position
    FROM ordered
    WHERE column_no IS NOT NULL AND place > 0
),
cells AS (
    SELECT batch, customer_id, feature, feature_position, value FROM scaled_cells JOIN numbers USING (feature)
    UNION ALL
    SELECT batch, customer_id, feature, feature_position, 1 FROM category_cells JOIN indicators USING (column_name, level)
)
SELECT
    customer_id,
    feature,
    feature_position,
    value AS feature_value,
    (SELECT count(*) FROM numbers) + (SELECT count(*) FROM indicators) AS feature_count
FROM cells
WHERE batch = 'new'
