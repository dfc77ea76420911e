-- Percentile ranks from plain windows.
-- uses: measured_customers
SELECT
    customer_id,
    CASE WHEN credit_score IS NOT NULL THEN
        (rank() OVER (ORDER BY credit_score) + count(*) OVER (ORDER BY credit_score))
        / 2 / count(credit_score) OVER ()
    END AS credit_score_rank_pct,
    CASE WHEN annual_income IS NOT NULL THEN
        (rank() OVER (ORDER BY annual_income) + count(*) OVER (ORDER BY annual_income))
        / 2 / count(annual_income) OVER ()
    END AS annual_income_rank_pct,
    CASE WHEN monthly_income IS NOT NULL THEN
        (rank() OVER (ORDER BY monthly_income) + count(*) OVER (ORDER BY monthly_income))
        / 2 / count(monthly_income) OVER ()
    END AS monthly_income_rank_pct,
    CASE WHEN debt_to_income_ratio IS NOT NULL THEN
        (rank() OVER (ORDER BY debt_to_income_ratio) + count(*) OVER (ORDER BY debt_to_income_ratio))
        / 2 / count(debt_to_income_ratio) OVER ()
    END AS debt_to_income_ratio_rank_pct,
    CASE WHEN credit_utilization IS NOT NULL THEN
        (rank() OVER (ORDER BY credit_utilization) + count(*) OVER (ORDER BY credit_utilization))
        / 2 / count(credit_utilization) OVER ()
    END AS credit_utilization_rank_pct,
    CASE WHEN account_age IS NOT NULL THEN
        (rank() OVER (ORDER BY account_age) + count(*) OVER (ORDER BY account_age))
        / 2 / count(account_age) OVER ()
    END AS account_age_rank_pct,
    CASE WHEN loan_amount IS NOT NULL THEN
        (rank() OVER (ORDER BY loan_amount) + count(*) OVER (ORDER BY loan_amount))
        / 2 / count(loan_amount) OVER ()
    END AS loan_amount_rank_pct,
    CASE WHEN total_debt_amount IS NOT NULL THEN
        (rank() OVER (ORDER BY total_debt_amount) + count(*) OVER (ORDER BY total_debt_amount))
        / 2 / count(total_debt_amount) OVER ()
    END AS total_debt_amount_rank_pct,
    CASE WHEN total_credit_limit IS NOT NULL THEN
        (rank() OVER (ORDER BY total_credit_limit) + count(*) OVER (ORDER BY total_credit_limit))
        / 2 / count(total_credit_limit) OVER ()
    END AS total_credit_limit_rank_pct,
    CASE WHEN revolving_balance IS NOT NULL THEN
        (rank() OVER (ORDER BY revolving_balance) + count(*) OVER (ORDER BY revolving_balance))
        / 2 / count(revolving_balance) OVER ()
    END AS revolving_balance_rank_pct,
    CASE WHEN available_credit IS NOT NULL THEN
        (rank() OVER (ORDER BY available_credit) + count(*) OVER (ORDER BY available_credit))
        / 2 / count(available_credit) OVER ()
    END AS available_credit_rank_pct,
    CASE WHEN monthly_payment IS NOT NULL THEN
        (rank() OVER (ORDER BY monthly_payment) + count(*) OVER (ORDER BY monthly_payment))
        / 2 / count(monthly_payment) OVER ()
    END AS monthly_payment_rank_pct,
    CASE WHEN payment_to_income_ratio IS NOT NULL THEN
        (rank() OVER (ORDER BY payment_to_income_ratio) + count(*) OVER (ORDER BY payment_to_income_ratio))
        / 2 / count(payment_to_income_ratio) OVER ()
    END AS payment_to_income_ratio_rank_pct,
    CASE WHEN loan_to_annual_income IS NOT NULL THEN
        (rank() OVER (ORDER BY loan_to_annual_income) + count(*) OVER (ORDER BY loan_to_annual_income))
        / 2 / count(loan_to_annual_income) OVER ()
    END AS loan_to_annual_income_rank_pct
FROM measured_customers
