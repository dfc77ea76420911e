-- Ability to repay and the loan's cost.
-- uses: parsed_financials, parsed_loans
SELECT
    customer_id,
    monthly_payment + existing_monthly_debt AS total_monthly_obligations,
    total_monthly_obligations / nullif(monthly_income, 0) AS total_obligation_ratio,
    monthly_income - total_monthly_obligations AS free_cash_flow,
    free_cash_flow / nullif(monthly_income, 0) * 100 AS free_cash_flow_pct,
    IF(total_obligation_ratio > 0.5, 1, 0) AS high_payment_stress,
    monthly_payment * loan_term AS total_loan_cost,
    IF(total_loan_cost < loan_amount, 0, total_loan_cost - loan_amount) AS total_interest_paid,
    total_loan_cost / nullif(loan_amount, 0) AS effective_interest_multiplier
FROM parsed_financials
JOIN parsed_loans USING (customer_id)
