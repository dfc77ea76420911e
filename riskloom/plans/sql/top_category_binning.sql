-- The most frequent officers and campaigns, with all others lumped together.
WITH batches AS (
    SELECT 'train' AS batch, * FROM application_metadata
    UNION ALL BY NAME
    SELECT 'new' AS batch, * FROM new_applications
),
officers AS (
    SELECT loan_officer_id FROM application_metadata WHERE loan_officer_id IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 20
),
campaigns AS (
    SELECT marketing_campaign FROM application_metadata WHERE marketing_campaign IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
)
SELECT
    batch,
    row_no,
    customer_ref AS customer_id,
    IF(loan_officer_id IN (FROM officers), loan_officer_id, 'OTHER_OFFICER') AS loan_officer_id_binned,
    IF(marketing_campaign IN (FROM campaigns), marketing_campaign, 'OTHER_CAMPAIGN')
        AS marketing_campaign_binned
FROM batches
