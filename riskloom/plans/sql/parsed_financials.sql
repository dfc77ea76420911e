-- The provider's figures as numbers.
WITH parsed AS (
    SELECT
        *,
        [
            IF(bare LIKE '-%', -1, 1) * try_cast(
                regexp_extract(regexp_replace(bare, '^-', ''), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE
            )
            FOR bare IN [
                regexp_replace(amount, '[$,''"()\s\x0b\x85\p{Z}]', '', 'g')
                FOR amount IN [
                    monthly_income, existing_monthly_debt, monthly_payment, revolving_balance,
                    credit_usage_amount, available_credit, total_monthly_debt_payment,
                    annual_debt_payment, total_debt_amount, monthly_free_cash_flow, total_credit_limit
                ]
            ]
        ] AS amounts
    FROM financial_ratios
)
SELECT
    cust_num AS customer_id,
    CASE WHEN isfinite(amounts[1]) THEN amounts[1] END AS monthly_income,
    CASE WHEN isfinite(amounts[2]) THEN amounts[2] END AS existing_monthly_debt,
    CASE WHEN isfinite(amounts[3]) THEN amounts[3] END AS monthly_payment,
    CASE WHEN isfinite(amounts[4]) THEN amounts[4] END AS revolving_balance,
    CASE WHEN isfinite(amounts[5]) THEN amounts[5] END AS credit_usage_amount,
    CASE WHEN isfinite(amounts[6]) THEN amounts[6] END AS available_credit,
    CASE WHEN isfinite(amounts[7]) THEN amounts[7] END AS total_monthly_debt_payment,
    CASE WHEN isfinite(amounts[8]) THEN amounts[8] END AS annual_debt_payment,
    CASE WHEN isfinite(amounts[9]) THEN amounts[9] END AS total_debt_amount,
    CASE WHEN isfinite(amounts[10]) THEN amounts[10] END AS monthly_free_cash_flow,
    CASE WHEN isfinite(amounts[11]) THEN amounts[11] END AS total_credit_limit,
    CASE WHEN isfinite(debt_to_income_ratio) THEN debt_to_income_ratio END AS debt_to_income_ratio,
    CASE WHEN isfinite(debt_service_ratio) THEN debt_service_ratio END AS debt_service_ratio,
    CASE WHEN isfinite(payment_to_income_ratio) THEN payment_to_income_ratio END AS payment_to_income_ratio,
    CASE WHEN isfinite(credit_utilization) THEN credit_utilization END AS credit_utilization,
    CASE WHEN isfinite(loan_to_annual_income) THEN loan_to_annual_income END AS loan_to_annual_income
FROM parsed
