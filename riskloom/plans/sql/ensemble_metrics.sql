-- Metrics of the blend per split, with the AUC from rank sums.
-- uses: weighted_ensemble
WITH ranked AS (
    SELECT
        *,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank,
        least(greatest(score, pow(2, -52)), 1 - pow(2, -52)) AS clipped
    FROM (SELECT customer_id, split_name, probability AS score FROM weighted_ensemble)
    JOIN customer_labels USING (customer_id)
    WINDOW by_score AS (PARTITION BY split_name ORDER BY score)
),
totals AS (
    SELECT
        split_name,
        count(*) AS customer_count,
        sum(mean_rank * label) AS rank_sum,
        avg(-ln(IF(label = 1, clipped, 1 - clipped))) AS log_loss,
        count(*) FILTER (label = 0 AND score < 0.5) AS tn,
        count(*) FILTER (label = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (label = 1 AND score < 0.5) AS fn,
        count(*) FILTER (label = 1 AND score >= 0.5) AS tp
    FROM ranked
    GROUP BY ALL
)
SELECT
    split_name,
    customer_count,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS auc_roc,
    log_loss,
    (tp + tn) / customer_count AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    tn, fp, fn, tp
FROM totals
