-- The ten cleaned columns with the most nulls.
-- uses: clean_customers
WITH gaps AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clean_customers)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
SELECT
    column_name,
    row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS missing_rank,
    missing_count,
    100 * missing_count / (SELECT count(*) FROM clean_customers) AS missing_percentage
FROM gaps
WHERE missing_count > 0
QUALIFY missing_rank <= 10
