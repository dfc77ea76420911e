-- Each loan officer's share of the training applications.
WITH batches AS (
    SELECT 'train' AS batch, * FROM application_metadata
    UNION ALL BY NAME
    SELECT 'new' AS batch, * FROM new_applications
),
shares AS (
    SELECT coalesce(loan_officer_id, 'nan') AS officer, count(*) / sum(count(*)) OVER () AS share
    FROM application_metadata
    GROUP BY officer
)
SELECT batch, row_no, customer_ref AS customer_id, coalesce(share, 0) AS cat_freq__loan_officer_id
FROM batches
LEFT JOIN shares ON officer = coalesce(loan_officer_id, 'nan')
