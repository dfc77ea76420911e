-- Each state's distribution of six measures.
-- uses: measured_customers
SELECT
    customer_id,
    IF(state IS NULL, NULL, avg(annual_income) OVER (PARTITION BY state)) AS annual_income_state_mean,
    IF(state IS NULL, NULL, median(annual_income) OVER (PARTITION BY state)) AS annual_income_state_median,
    IF(state IS NULL, NULL, stddev_samp(annual_income) OVER (PARTITION BY state)) AS annual_income_state_std,
    IF(state IS NULL, NULL, min(annual_income) OVER (PARTITION BY state)) AS annual_income_state_min,
    IF(state IS NULL, NULL, max(annual_income) OVER (PARTITION BY state)) AS annual_income_state_max,
    IF(state IS NULL, NULL, quantile_cont(annual_income, 0.25) OVER (PARTITION BY state))
        AS annual_income_state_p25,
    IF(state IS NULL, NULL, quantile_cont(annual_income, 0.75) OVER (PARTITION BY state))
        AS annual_income_state_p75,
    annual_income - annual_income_state_mean AS annual_income_dist_from_state_mean,
    annual_income - annual_income_state_median AS annual_income_dist_from_state_median,
    IF(state IS NULL, NULL, avg(credit_score) OVER (PARTITION BY state)) AS credit_score_state_mean,
    IF(state IS NULL, NULL, median(credit_score) OVER (PARTITION BY state)) AS credit_score_state_median,
    IF(state IS NULL, NULL, stddev_samp(credit_score) OVER (PARTITION BY state)) AS credit_score_state_std,
    IF(state IS NULL, NULL, min(credit_score::DOUBLE) OVER (PARTITION BY state)) AS credit_score_state_min,
    IF(state IS NULL, NULL, max(credit_score::DOUBLE) OVER (PARTITION BY state)) AS credit_score_state_max,
    IF(state IS NULL, NULL, quantile_cont(credit_score, 0.25) OVER (PARTITION BY state))
        AS credit_score_state_p25,
    IF(state IS NULL, NULL, quantile_cont(credit_score, 0.75) OVER (PARTITION BY state))
        AS credit_score_state_p75,
    credit_score - credit_score_state_mean AS credit_score_dist_from_state_mean,
    credit_score - credit_score_state_median AS credit_score_dist_from_state_median,
    IF(state IS NULL, NULL, avg(debt_to_income_ratio) OVER (PARTITION BY state))
        AS debt_to_income_ratio_state_mean,
    IF(state IS NULL, NULL, median(debt_to_income_ratio) OVER (PARTITION BY state))
        AS debt_to_income_ratio_state_median,
    IF(state IS NULL, NULL, stddev_samp(debt_to_income_ratio) OVER (PARTITION BY state))
        AS debt_to_income_ratio_state_std,
    IF(state IS NULL, NULL, min(debt_to_income_ratio) OVER (PARTITION BY state))
        AS debt_to_income_ratio_state_min,
    IF(state IS NULL, NULL, max(debt_to_income_ratio) OVER (PARTITION BY state))
        AS debt_to_income_ratio_state_max,
    IF(state IS NULL, NULL, quantile_cont(debt_to_income_ratio, 0.25) OVER (PARTITION BY state))
        AS debt_to_income_ratio_state_p25,
    IF(state IS NULL, NULL, quantile_cont(debt_to_income_ratio, 0.75) OVER (PARTITION BY state))
        AS debt_to_income_ratio_state_p75,
    debt_to_income_ratio - debt_to_income_ratio_state_mean AS debt_to_income_ratio_dist_from_state_mean,
    debt_to_income_ratio - debt_to_income_ratio_state_median AS debt_to_income_ratio_dist_from_state_median,
    IF(state IS NULL, NULL, avg(loan_amount) OVER (PARTITION BY state)) AS loan_amount_state_mean,
    IF(state IS NULL, NULL, median(loan_amount) OVER (PARTITION BY state)) AS loan_amount_state_median,
    IF(state IS NULL, NULL, stddev_samp(loan_amount) OVER (PARTITION BY state)) AS loan_amount_state_std,
    IF(state IS NULL, NULL, min(loan_amount) OVER (PARTITION BY state)) AS loan_amount_state_min,
    IF(state IS NULL, NULL, max(loan_amount) OVER (PARTITION BY state)) AS loan_amount_state_max,
    IF(state IS NULL, NULL, quantile_cont(loan_amount, 0.25) OVER (PARTITION BY state))
        AS loan_amount_state_p25,
    IF(state IS NULL, NULL, quantile_cont(loan_amount, 0.75) OVER (PARTITION BY state))
        AS loan_amount_state_p75,
    loan_amount - loan_amount_state_mean AS loan_amount_dist_from_state_mean,
    loan_amount - loan_amount_state_median AS loan_amount_dist_from_state_median,
    IF(state IS NULL, NULL, avg(total_debt_amount) OVER (PARTITION BY state)) AS total_debt_amount_state_mean,
    IF(state IS NULL, NULL, median(total_debt_amount) OVER (PARTITION BY state))
        AS total_debt_amount_state_median,
    IF(state IS NULL, NULL, stddev_samp(total_debt_amount) OVER (PARTITION BY state))
        AS total_debt_amount_state_std,
    IF(state IS NULL, NULL, min(total_debt_amount) OVER (PARTITION BY state)) AS total_debt_amount_state_min,
    IF(state IS NULL, NULL, max(total_debt_amount) OVER (PARTITION BY state)) AS total_debt_amount_state_max,
    IF(state IS NULL, NULL, quantile_cont(total_debt_amount, 0.25) OVER (PARTITION BY state))
        AS total_debt_amount_state_p25,
    IF(state IS NULL, NULL, quantile_cont(total_debt_amount, 0.75) OVER (PARTITION BY state))
        AS total_debt_amount_state_p75,
    total_debt_amount - total_debt_amount_state_mean AS total_debt_amount_dist_from_state_mean,
    total_debt_amount - total_debt_amount_state_median AS total_debt_amount_dist_from_state_median,
    IF(state IS NULL, NULL, avg(credit_utilization) OVER (PARTITION BY state))
        AS credit_utilization_state_mean,
    IF(state IS NULL, NULL, median(credit_utilization) OVER (PARTITION BY state))
        AS credit_utilization_state_median,
    IF(state IS NULL, NULL, stddev_samp(credit_utilization) OVER (PARTITION BY state))
        AS credit_utilization_state_std,
    IF(state IS NULL, NULL, min(credit_utilization) OVER (PARTITION BY state))
        AS credit_utilization_state_min,
    IF(state IS NULL, NULL, max(credit_utilization) OVER (PARTITION BY state))
        AS credit_utilization_state_max,
    IF(state IS NULL, NULL, quantile_cont(credit_utilization, 0.25) OVER (PARTITION BY state))
        AS credit_utilization_state_p25,
    IF(state IS NULL, NULL, quantile_cont(credit_utilization, 0.75) OVER (PARTITION BY state))
        AS credit_utilization_state_p75,
    credit_utilization - credit_utilization_state_mean AS credit_utilization_dist_from_state_mean,
    credit_utilization - credit_utilization_state_median AS credit_utilization_dist_from_state_median
FROM measured_customers
