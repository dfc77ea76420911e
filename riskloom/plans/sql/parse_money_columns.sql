-- The eleven amounts as numbers.
-- uses: parsed_financials
SELECT
    customer_id, monthly_income, existing_monthly_debt, monthly_payment, revolving_balance,
    credit_usage_amount, available_credit, total_monthly_debt_payment, annual_debt_payment,
    total_debt_amount, monthly_free_cash_flow, total_credit_limit
FROM parsed_financials
