-- Logs, roots, squares and products.
-- uses: measured_customers
SELECT
    customer_id,
    ln(1 + greatest(loan_amount, 0)) AS loan_amount_log,
    ln(1 + greatest(annual_income, 0)) AS annual_income_log,
    ln(1 + greatest(total_debt_amount, 0)) AS total_debt_amount_log,
    ln(1 + greatest(total_credit_limit, 0)) AS total_credit_limit_log,
    ln(1 + greatest(monthly_income, 0)) AS monthly_income_log,
    sqrt(greatest(debt_to_income_ratio, 0)) AS debt_to_income_ratio_sqrt,
    sqrt(greatest(credit_utilization, 0)) AS credit_utilization_sqrt,
    sqrt(greatest(num_credit_accounts, 0)) AS num_credit_accounts_sqrt,
    sqrt(greatest(oldest_credit_line_age, 0)) AS oldest_credit_line_age_sqrt,
    sqrt(greatest(employment_length, 0)) AS employment_length_sqrt,
    pow(credit_score, 2) AS credit_score_squared,
    credit_score * debt_to_income_ratio AS credit_score_times_debt_to_income_ratio,
    pow(annual_income, 2) AS annual_income_squared,
    annual_income * loan_amount AS annual_income_times_loan_amount,
    pow(credit_utilization, 2) AS credit_utilization_squared,
    credit_utilization * num_credit_accounts AS credit_utilization_times_num_credit_accounts,
    pow(age, 2) AS age_squared,
    age * employment_length AS age_times_employment_length
FROM measured_customers
