-- Regional figures as numbers.
WITH parsed AS (
    SELECT
        *,
        [
            try_cast(regexp_extract(
                regexp_replace(figure, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'),
                '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
            ) AS DOUBLE)
            FOR figure IN [
                regional_unemployment_rate, regional_median_income, regional_median_rent,
                housing_price_index, cost_of_living_index
            ]
        ] AS amounts
    FROM geographic_data
)
SELECT
    id AS customer_id,
    state,
    CASE WHEN isfinite(amounts[1]) THEN amounts[1] END AS regional_unemployment_rate,
    CASE WHEN isfinite(amounts[2]) THEN amounts[2] END AS regional_median_income,
    CASE WHEN isfinite(amounts[3]) THEN amounts[3] END AS regional_median_rent,
    CASE WHEN isfinite(amounts[4]) THEN amounts[4] END AS housing_price_index,
    CASE WHEN isfinite(amounts[5]) THEN amounts[5] END AS cost_of_living_index
FROM parsed
