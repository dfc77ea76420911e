-- New applications with whatever the five sources know.
-- uses: parsed_credit_history, parsed_demographics, parsed_financials, parsed_regions, parsed_loans
WITH applications AS (
    SELECT
        row_no,
        submitted_at,
        customer_ref AS customer_id,
        application_id, application_hour, application_day_of_week, account_open_year, channel,
        num_login_sessions, has_mobile_app, paperless_billing, marketing_campaign, loan_officer_id
    FROM new_applications
    WHERE customer_ref IS NOT NULL
)
SELECT *
FROM applications
LEFT JOIN parsed_credit_history USING (customer_id)
LEFT JOIN (SELECT * EXCLUDE (row_no) FROM parsed_demographics) USING (customer_id)
LEFT JOIN parsed_financials USING (customer_id)
LEFT JOIN parsed_regions USING (customer_id)
LEFT JOIN parsed_loans USING (customer_id)
