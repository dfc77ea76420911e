-- Demographics with the income as a number and standard employment types.
WITH parsed AS (
    SELECT
        *,
        regexp_replace(employment_type, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS trimmed,
        translate(lower(employment_type), '_-', '  ') AS words,
        [
            IF(bare LIKE '-%', -1, 1) * try_cast(
                regexp_extract(regexp_replace(bare, '^-', ''), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE
            )
            FOR bare IN [
                regexp_replace(amount, '[$,''"()\s\x0b\x85\p{Z}]', '', 'g')
                FOR amount IN [
                    annual_income
                ]
            ]
        ] AS amounts
    FROM demographics
)
SELECT
    row_no,
    cust_id AS customer_id,
    age,
    CASE WHEN isfinite(amounts[1]) THEN amounts[1] END AS annual_income,
    CASE
        WHEN words LIKE '%fulltime%' OR words LIKE '%full time%' OR words LIKE '%ft%' THEN 'Full-time'
        WHEN words LIKE '%self emp%' THEN 'Self-employed'
        WHEN words LIKE '%parttime%' OR words LIKE '%part time%' OR words LIKE '%pt%' THEN 'Part-time'
        WHEN words LIKE '%contract%' THEN 'Contractor'
        ELSE trimmed
    END AS employment_type,
    CASE WHEN isfinite(employment_length) THEN employment_length END AS employment_length,
    education
FROM parsed
