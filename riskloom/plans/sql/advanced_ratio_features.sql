-- Cost-adjusted ratios and range-scaled scores.
-- uses: measured_customers
SELECT
    customer_id,
    annual_income / nullif(regional_median_income * cost_of_living_index / 100, 0)
        AS income_to_regional_cost_adjusted,
    available_credit / nullif(annual_income / 12, 0) AS available_credit_to_income_ratio,
    monthly_payment / nullif(available_credit, 0) AS payment_to_available_credit_ratio,
    list_avg([
        (debt_to_income_ratio - min(debt_to_income_ratio) OVER ())
            / nullif(max(debt_to_income_ratio) OVER () - min(debt_to_income_ratio) OVER (), 0),
        (debt_service_ratio - min(debt_service_ratio) OVER ())
            / nullif(max(debt_service_ratio) OVER () - min(debt_service_ratio) OVER (), 0),
        (payment_to_income_ratio - min(payment_to_income_ratio) OVER ())
            / nullif(max(payment_to_income_ratio) OVER () - min(payment_to_income_ratio) OVER (), 0),
        (credit_utilization - min(credit_utilization) OVER ())
            / nullif(max(credit_utilization) OVER () - min(credit_utilization) OVER (), 0)
    ]) AS debt_burden_score,
    list_avg([
        (account_age - min(account_age) OVER ())
            / nullif(max(account_age) OVER () - min(account_age) OVER (), 0),
        (account_diversity_index - min(account_diversity_index) OVER ())
            / nullif(max(account_diversity_index) OVER () - min(account_diversity_index) OVER (), 0),
        (oldest_account_age_months - min(oldest_account_age_months) OVER ())
            / nullif(max(oldest_account_age_months) OVER () - min(oldest_account_age_months) OVER (), 0)
    ]) AS credit_depth_score
FROM measured_customers
