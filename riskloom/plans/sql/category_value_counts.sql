-- The values of each text column by falling count.
-- uses: source_cells
SELECT
    dataset,
    column_name,
    value AS category_value,
    count(*) AS value_count,
    row_number() OVER (PARTITION BY dataset, column_name ORDER BY count(*) DESC, value)::INT AS value_rank,
    count(*) OVER (PARTITION BY dataset, column_name) AS distinct_count
FROM source_cells
WHERE column_kind = 'categorical' AND value IS NOT NULL
GROUP BY dataset, column_name, value
QUALIFY distinct_count <= 100 OR value_rank <= 50
