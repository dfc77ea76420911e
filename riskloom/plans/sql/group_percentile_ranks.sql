-- Percentile ranks within state and employment type, from plain windows.
-- uses: measured_customers
SELECT
    customer_id,
    CASE WHEN annual_income IS NOT NULL AND state IS NOT NULL THEN
        (rank() OVER (PARTITION BY state ORDER BY annual_income)
            + count(*) OVER (PARTITION BY state ORDER BY annual_income))
        / 2 / count(annual_income) OVER (PARTITION BY state)
    END AS annual_income_rank_pct_by_state,
    CASE WHEN credit_score IS NOT NULL AND state IS NOT NULL THEN
        (rank() OVER (PARTITION BY state ORDER BY credit_score)
            + count(*) OVER (PARTITION BY state ORDER BY credit_score))
        / 2 / count(credit_score) OVER (PARTITION BY state)
    END AS credit_score_rank_pct_by_state,
    CASE WHEN debt_to_income_ratio IS NOT NULL AND state IS NOT NULL THEN
        (rank() OVER (PARTITION BY state ORDER BY debt_to_income_ratio)
            + count(*) OVER (PARTITION BY state ORDER BY debt_to_income_ratio))
        / 2 / count(debt_to_income_ratio) OVER (PARTITION BY state)
    END AS debt_to_income_ratio_rank_pct_by_state,
    CASE WHEN annual_income IS NOT NULL AND employment_type IS NOT NULL THEN
        (rank() OVER (PARTITION BY employment_type ORDER BY annual_income)
            + count(*) OVER (PARTITION BY employment_type ORDER BY annual_income))
        / 2 / count(annual_income) OVER (PARTITION BY employment_type)
    END AS annual_income_rank_pct_by_employment,
    CASE WHEN debt_to_income_ratio IS NOT NULL AND employment_type IS NOT NULL THEN
        (rank() OVER (PARTITION BY employment_type ORDER BY debt_to_income_ratio)
            + count(*) OVER (PARTITION BY employment_type ORDER BY debt_to_income_ratio))
        / 2 / count(debt_to_income_ratio) OVER (PARTITION BY employment_type)
    END AS debt_to_income_ratio_rank_pct_by_employment
FROM measured_customers
