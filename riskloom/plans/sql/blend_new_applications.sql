-- The blend of the new applicants' scores.
-- uses: ensemble_weights
SELECT
    customer_id,
    count(*)::INT AS model_count,
    least(sum(weight), 1) AS weight_covered,
    coalesce(sum(weight * score) / nullif(sum(weight), 0), avg(score)) AS default_probability
FROM latest_scores
JOIN ensemble_weights USING (model_key)
WHERE split_name = 'new'
GROUP BY customer_id
