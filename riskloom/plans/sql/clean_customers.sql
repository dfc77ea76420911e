-- The merged customers with employment lengths filled.
-- uses: merged_customers
WITH by_type AS (
    SELECT
        *,
        count(employment_length) OVER () > 100 AS is_filled,
        coalesce(
            employment_length,
            IF(employment_type IS NULL, NULL, median(employment_length) OVER (PARTITION BY employment_type))
        ) AS typical
    FROM merged_customers
)
SELECT * EXCLUDE (is_filled, typical) REPLACE (
    IF(is_filled, coalesce(typical, median(typical) OVER ()), employment_length) AS employment_length
)
FROM by_type
