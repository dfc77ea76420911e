-- The credit bureau's file without NaN and infinities.
SELECT
    customer_number AS customer_id,
    credit_score,
    num_credit_accounts,
    num_delinquencies_2yrs,
    num_inquiries_6mo,
    recent_inquiry_count,
    CASE WHEN isfinite(oldest_credit_line_age) THEN oldest_credit_line_age END AS oldest_credit_line_age,
    CASE WHEN isfinite(oldest_account_age_months) THEN oldest_account_age_months END AS oldest_account_age_months,
    CASE WHEN isfinite(account_diversity_index) THEN account_diversity_index END AS account_diversity_index
FROM credit_history
