-- The latest row per customer, model and split.
SELECT *
FROM model_scores
QUALIFY row_number() OVER (PARTITION BY customer_id, model_key, split_name ORDER BY scored_at DESC) = 1
