-- The columns that the enhanced feature set adds to v1.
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
    age * employment_length AS age_times_employment_length,
    IF(state IS NULL, NULL, avg(credit_score) OVER (PARTITION BY state)) AS credit_score_state_mean,
    credit_score - credit_score_state_mean AS credit_score_dist_from_state_mean,
    IF(
        state IS NULL OR count(DISTINCT credit_score) OVER (PARTITION BY state) < 2,
        0,
        credit_score_dist_from_state_mean / stddev_samp(credit_score) OVER (PARTITION BY state)
    ) AS credit_score_state_zscore,
    IF(employment_type IS NULL, NULL, avg(credit_score) OVER (PARTITION BY employment_type))
        AS credit_score_emp_mean,
    credit_score - credit_score_emp_mean AS credit_score_vs_emp_mean,
    IF(state IS NULL, NULL, avg(annual_income) OVER (PARTITION BY state)) AS annual_income_state_mean,
    annual_income - annual_income_state_mean AS annual_income_dist_from_state_mean,
    IF(
        state IS NULL OR count(DISTINCT annual_income) OVER (PARTITION BY state) < 2,
        0,
        annual_income_dist_from_state_mean / stddev_samp(annual_income) OVER (PARTITION BY state)
    ) AS annual_income_state_zscore,
    IF(employment_type IS NULL, NULL, avg(annual_income) OVER (PARTITION BY employment_type))
        AS annual_income_emp_mean,
    annual_income - annual_income_emp_mean AS annual_income_vs_emp_mean,
    IF(state IS NULL, NULL, avg(debt_to_income_ratio) OVER (PARTITION BY state))
        AS debt_to_income_ratio_state_mean,
    debt_to_income_ratio - debt_to_income_ratio_state_mean AS debt_to_income_ratio_dist_from_state_mean,
    IF(
        state IS NULL OR count(DISTINCT debt_to_income_ratio) OVER (PARTITION BY state) < 2,
        0,
        debt_to_income_ratio_dist_from_state_mean / stddev_samp(debt_to_income_ratio) OVER (PARTITION BY state)
    ) AS debt_to_income_ratio_state_zscore,
    IF(employment_type IS NULL, NULL, avg(debt_to_income_ratio) OVER (PARTITION BY employment_type))
        AS debt_to_income_ratio_emp_mean,
    debt_to_income_ratio - debt_to_income_ratio_emp_mean AS debt_to_income_ratio_vs_emp_mean,
    income_band AS income_category,
    loan_band AS loan_amount_category,
    IF(application_hour BETWEEN 9 AND 17, 1, 0) AS business_hours,
    IF(application_hour NOT BETWEEN 6 AND 21, 1, 0) AS late_night_application,
    IF(application_day_of_week IN (1, 2, 3), 1, 0) AS mid_week,
    IF(application_day_of_week = 0, 1, 0) AS is_monday,
    IF(account_open_year >= 2024, 1, 0) AS new_account,
    IF(account_open_year <= 2020, 1, 0) AS mature_account,
    pow(2025 - account_open_year, 2) AS account_age_squared,
    [
        round_even((p[1] * 0.3 + p[2] * 0.25 + p[3] * 0.2 + p[4] * 0.15 + p[5] * 0.1) * 100 * 100, 0) / 100
        FOR p IN [[
            IF(part IS NULL, 0.5, least(greatest(part, 0), 1))
            FOR part IN [
                (850 - credit_score) / 550, debt_to_income_ratio / 2, credit_utilization,
                num_delinquencies_2yrs / 2, num_inquiries_6mo / 5
            ]
        ]]
    ][1] AS composite_risk_score,
    round_even(list_avg(
        [
            IF(part IS NULL, 0.5, least(greatest(part, 0), 1))
            FOR part IN [
                employment_length / 10, oldest_credit_line_age / 20, account_age / 10
            ]
        ]
    ) * 100 * 100, 0) / 100 AS financial_stability_score,
    monthly_payment + existing_monthly_debt AS total_monthly_obligations,
    total_monthly_obligations / nullif(monthly_income, 0) AS total_obligation_ratio,
    monthly_income - total_monthly_obligations AS free_cash_flow,
    free_cash_flow / nullif(monthly_income, 0) * 100 AS free_cash_flow_pct,
    IF(total_obligation_ratio > 0.5, 1, 0) AS high_payment_stress,
    monthly_payment * loan_term AS total_loan_cost,
    IF(total_loan_cost < loan_amount, 0, total_loan_cost - loan_amount) AS total_interest_paid,
    total_loan_cost / nullif(loan_amount, 0) AS effective_interest_multiplier
FROM measured_customers
