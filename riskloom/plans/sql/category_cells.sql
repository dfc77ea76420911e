-- One row per row of both batches and category, with null as a level.
-- uses: both_batches
SELECT row_id, batch, customer_id, default_label, column_name, coalesce(value, 'nan') AS level
FROM both_batches UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    channel, marketing_campaign, loan_officer_id, employment_type, education, state, loan_type,
    channel_loan_details, currency_code, credit_score_bin, income_category, loan_amount_category
))
