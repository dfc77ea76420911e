-- The labelled meta-features of customers who are in all sources.
-- uses: meta_features, merged_customers
SELECT customer_id, split_name, default_label, meta_features.* EXCLUDE (customer_id, split_name)
FROM meta_features
JOIN (SELECT customer_id, max(default_label) AS default_label FROM merged_customers GROUP BY 1)
    USING (customer_id)
WHERE split_name IN ('oof', 'test')
