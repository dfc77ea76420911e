-- The plain mean and the spread of the latest scores.
-- uses: latest_scores
SELECT
    customer_id,
    split_name,
    count(*)::INT AS model_count,
    avg(score) AS probability,
    stddev_pop(score) AS score_std,
    min(score) AS score_min,
    max(score) AS score_max,
    max(scored_at) AS last_scored_at
FROM latest_scores
GROUP BY customer_id, split_name
