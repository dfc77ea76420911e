-- Count, moments and quartiles of the standardized measures.
-- uses: measured_customers
WITH measures AS (
    SELECT
        credit_score, annual_income, monthly_income, debt_to_income_ratio, credit_utilization, account_age,
        loan_amount, total_debt_amount
    FROM measured_customers
)
SELECT
    feature,
    count(value) AS value_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    max(value) AS max_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75
FROM measures UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
GROUP BY feature
