-- Equally large deciles, and the grid of quintiles of score and income.
-- uses: clean_customers
WITH bins AS (
    SELECT
        customer_id,
        IF(credit_score IS NULL, NULL, greatest(1, ceil(
            10 * (rank() OVER (ORDER BY credit_score NULLS LAST, customer_id) - 1)
            / greatest(count(credit_score) OVER () - 1, 1)
        )))::INT - 1 AS score_10,
        IF(annual_income IS NULL, NULL, greatest(1, ceil(
            10 * (rank() OVER (ORDER BY annual_income NULLS LAST, customer_id) - 1)
            / greatest(count(annual_income) OVER () - 1, 1)
        )))::INT - 1 AS income_10,
        IF(debt_to_income_ratio IS NULL, NULL, greatest(1, ceil(
            10 * (rank() OVER (ORDER BY debt_to_income_ratio NULLS LAST, customer_id) - 1)
            / greatest(count(debt_to_income_ratio) OVER () - 1, 1)
        )))::INT - 1 AS debt_10,
        IF(credit_score IS NULL, NULL, greatest(1, ceil(
            5 * (rank() OVER (ORDER BY credit_score NULLS LAST, customer_id) - 1)
            / greatest(count(credit_score) OVER () - 1, 1)
        )))::INT - 1 AS score_5,
        IF(annual_income IS NULL, NULL, greatest(1, ceil(
            5 * (rank() OVER (ORDER BY annual_income NULLS LAST, customer_id) - 1)
            / greatest(count(annual_income) OVER () - 1, 1)
        )))::INT - 1 AS income_5
    FROM clean_customers
)
SELECT
    customer_id,
    'bin_' || score_10 AS credit_score_bin_10,
    'income_bin_' || income_10 AS income_bin_10,
    'dti_bin_' || debt_10 AS dti_bin_10,
    nullif(coalesce(score_5::TEXT, 'nan') || '_' || coalesce(income_5::TEXT, 'nan'), 'nan_nan')
        AS credit_income_interaction
FROM bins
