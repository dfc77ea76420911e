-- The two rule-based scores.
-- uses: measured_customers
SELECT
    customer_id,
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
    ) * 100 * 100, 0) / 100 AS financial_stability_score
FROM measured_customers
