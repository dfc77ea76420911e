-- Loans with the amount as a number and standard loan types.
WITH parsed AS (
    SELECT
        *,
        regexp_replace(loan_type, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS trimmed,
        [
            IF(bare LIKE '-%', -1, 1) * try_cast(
                regexp_extract(regexp_replace(bare, '^-', ''), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE
            )
            FOR bare IN [
                regexp_replace(amount, '[$,''"()\s\x0b\x85\p{Z}]', '', 'g')
                FOR amount IN [
                    loan_amount
                ]
            ]
        ] AS amounts
    FROM loan_details
)
SELECT
    customer_id,
    CASE
        WHEN lower(trimmed) IN ('personal', 'personnel') THEN 'Personal'
        WHEN lower(trimmed) IN ('home loan', 'homeloan', 'mortgage') THEN 'Home Loan'
        WHEN lower(trimmed) IN ('credit card', 'creditcard', 'credit') THEN 'Credit Card'
        WHEN trimmed = '' THEN ''
        WHEN trimmed IS NOT NULL THEN array_to_string([
            IF(i > 1 AND regexp_matches(trimmed[i - 1], '\pL'), lower(trimmed[i]), upper(trimmed[i]))
            FOR i IN range(1, length(trimmed) + 1)
        ], '')
    END AS loan_type,
    CASE WHEN isfinite(amounts[1]) THEN amounts[1] END AS loan_amount,
    loan_term,
    CASE WHEN isfinite(loan_to_value_ratio) THEN loan_to_value_ratio END AS loan_to_value_ratio,
    channel AS channel_loan_details,
    currency_code
FROM parsed
