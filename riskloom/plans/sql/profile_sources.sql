-- Rows, nulls and distinct values per column.
-- uses: source_cells
SELECT
    dataset,
    column_name,
    column_kind,
    count(*) AS row_count,
    count(value) AS non_null_count,
    row_count - non_null_count AS null_count,
    100 * null_count / row_count AS null_percentage,
    count(DISTINCT value) AS distinct_count
FROM source_cells
GROUP BY dataset, column_name, column_kind
