-- State crossed with employment type and credit score band.
-- uses: measured_customers
SELECT
    customer_id,
    nullif(coalesce(state, 'nan') || '_' || coalesce(employment_type, 'nan'), 'nan_nan')
        AS state_employment_interaction,
    nullif(coalesce(state, 'nan') || '_' || coalesce(score_band, 'nan'), 'nan_nan')
        AS state_credit_bin_interaction
FROM measured_customers
