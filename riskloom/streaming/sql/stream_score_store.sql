-- The latest scores with their predictions.
-- uses: latest_scores
SELECT *, (score >= 0.5)::INT AS prediction FROM latest_scores
