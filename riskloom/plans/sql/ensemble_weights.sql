-- The members and their weights.
-- uses: cross_validation_metrics
WITH members AS (
    SELECT model_key, coalesce(auc_roc, 0.5) AS cv_auc, greatest(auc_roc - 0.5, 0) AS merit
    FROM (
        SELECT model_key FROM model_scores WHERE split_name = 'oof'
        INTERSECT
        SELECT model_key FROM model_scores WHERE split_name = 'test'
    )
    LEFT JOIN cross_validation_metrics USING (model_key)
)
SELECT
    model_key,
    cv_auc,
    coalesce(merit / nullif(sum(merit) OVER (), 0), 1 / count(*) OVER ()) AS weight,
    1 / count(*) OVER () AS equal_weight,
    row_number() OVER (ORDER BY cv_auc DESC, model_key)::INT AS auc_rank
FROM members
