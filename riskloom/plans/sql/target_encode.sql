-- Smoothed default rates of state and campaign.
-- uses: level_codes
SELECT
    batch,
    customer_id,
    coalesce(
        max(default_rate) FILTER (column_name = 'state'),
        (SELECT avg(default_label) FROM clean_customers)
    ) AS cat_target__state,
    coalesce(
        max(default_rate) FILTER (column_name = 'marketing_campaign'),
        (SELECT avg(default_label) FROM clean_customers)
    ) AS cat_target__marketing_campaign
FROM category_cells
LEFT JOIN level_codes USING (column_name, level)
GROUP BY row_id, batch, customer_id
