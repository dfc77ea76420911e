-- Every code of every training level.
-- uses: category_cells
WITH levels AS (
    SELECT
        column_name,
        level,
        count(*) AS row_count,
        avg(default_label) AS own_rate,
        (SELECT avg(default_label) FROM clean_customers) AS overall_rate,
        1 / (1 + exp(-(count(*) - 5) / 10)) AS weight,
        list_position(CASE column_name
            WHEN 'education' THEN ['High School', 'Some College', 'Bachelor', 'Graduate', 'Advanced']
            WHEN 'credit_score_bin' THEN ['poor', 'fair', 'good', 'excellent']
            WHEN 'income_category' THEN ['very_low', 'low', 'medium', 'high', 'very_high']
            WHEN 'loan_amount_category' THEN ['small', 'medium', 'large', 'very_large', 'huge']
        END, level) AS known_place
    FROM category_cells
    WHERE batch = 'train'
    GROUP BY column_name, level
)
SELECT
    column_name,
    level,
    count(*) OVER (PARTITION BY column_name) AS level_count,
    row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS place,
    row_number() OVER (PARTITION BY column_name ORDER BY known_place NULLS LAST, level) - 1 AS ordinal,
    weight * own_rate + (1 - weight) * overall_rate AS default_rate,
    row_count / (SELECT count(*) FROM clean_customers) AS share
FROM levels
