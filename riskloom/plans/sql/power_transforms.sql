-- Log, square root, square and cube root of nine amounts.
-- uses: measured_customers
SELECT
    customer_id,
    IF(annual_income <= -1, NULL, ln(1 + coalesce(annual_income, 0))) AS annual_income_log,
    sqrt(greatest(annual_income, 0)) AS annual_income_sqrt,
    pow(coalesce(annual_income, 0), 2) AS annual_income_squared,
    cbrt(greatest(annual_income, 0)) AS annual_income_cbrt,
    IF(monthly_income <= -1, NULL, ln(1 + coalesce(monthly_income, 0))) AS monthly_income_log,
    sqrt(greatest(monthly_income, 0)) AS monthly_income_sqrt,
    pow(coalesce(monthly_income, 0), 2) AS monthly_income_squared,
    cbrt(greatest(monthly_income, 0)) AS monthly_income_cbrt,
    IF(loan_amount <= -1, NULL, ln(1 + coalesce(loan_amount, 0))) AS loan_amount_log,
    sqrt(greatest(loan_amount, 0)) AS loan_amount_sqrt,
    pow(coalesce(loan_amount, 0), 2) AS loan_amount_squared,
    cbrt(greatest(loan_amount, 0)) AS loan_amount_cbrt,
    IF(total_debt_amount <= -1, NULL, ln(1 + coalesce(total_debt_amount, 0))) AS total_debt_amount_log,
    sqrt(greatest(total_debt_amount, 0)) AS total_debt_amount_sqrt,
    pow(coalesce(total_debt_amount, 0), 2) AS total_debt_amount_squared,
    cbrt(greatest(total_debt_amount, 0)) AS total_debt_amount_cbrt,
    IF(total_credit_limit <= -1, NULL, ln(1 + coalesce(total_credit_limit, 0))) AS total_credit_limit_log,
    sqrt(greatest(total_credit_limit, 0)) AS total_credit_limit_sqrt,
    pow(coalesce(total_credit_limit, 0), 2) AS total_credit_limit_squared,
    cbrt(greatest(total_credit_limit, 0)) AS total_credit_limit_cbrt,
    IF(revolving_balance <= -1, NULL, ln(1 + coalesce(revolving_balance, 0))) AS revolving_balance_log,
    sqrt(greatest(revolving_balance, 0)) AS revolving_balance_sqrt,
    pow(coalesce(revolving_balance, 0), 2) AS revolving_balance_squared,
    cbrt(greatest(revolving_balance, 0)) AS revolving_balance_cbrt,
    IF(available_credit <= -1, NULL, ln(1 + coalesce(available_credit, 0))) AS available_credit_log,
    sqrt(greatest(available_credit, 0)) AS available_credit_sqrt,
    pow(coalesce(available_credit, 0), 2) AS available_credit_squared,
    cbrt(greatest(available_credit, 0)) AS available_credit_cbrt,
    IF(monthly_payment <= -1, NULL, ln(1 + coalesce(monthly_payment, 0))) AS monthly_payment_log,
    sqrt(greatest(monthly_payment, 0)) AS monthly_payment_sqrt,
    pow(coalesce(monthly_payment, 0), 2) AS monthly_payment_squared,
    cbrt(greatest(monthly_payment, 0)) AS monthly_payment_cbrt,
    IF(credit_score <= -1, NULL, ln(1 + coalesce(credit_score, 0))) AS credit_score_log,
    sqrt(greatest(credit_score, 0)) AS credit_score_sqrt,
    pow(coalesce(credit_score, 0), 2) AS credit_score_squared,
    cbrt(greatest(credit_score, 0)) AS credit_score_cbrt
FROM measured_customers
