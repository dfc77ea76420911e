-- The blend of the out-of-fold and test scores.
-- uses: ensemble_weights
SELECT
    customer_id,
    split_name,
    count(*)::INT AS model_count,
    coalesce(sum(weight * score) / nullif(sum(weight), 0), avg(score)) AS probability,
    (probability >= 0.5)::INT AS prediction
FROM latest_scores
JOIN ensemble_weights USING (model_key)
WHERE split_name IN ('oof', 'test')
GROUP BY customer_id, split_name
