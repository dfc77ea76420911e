-- The members by test AUC, and the gain of the blend over the best.
-- uses: model_metrics, ensemble_metrics
WITH members AS (
    SELECT
        model_key,
        max(auc_roc) FILTER (split_name = 'oof') AS oof_auc,
        max(auc_roc) FILTER (split_name = 'test') AS test_auc,
        row_number() OVER (ORDER BY test_auc DESC NULLS LAST, model_key)::INT AS test_rank
    FROM ensemble_weights
    LEFT JOIN model_metrics USING (model_key)
    GROUP BY model_key
),
blend AS (
    SELECT
        max(auc_roc) FILTER (split_name = 'oof') AS oof_auc,
        max(auc_roc) FILTER (split_name = 'test') AS test_auc
    FROM ensemble_metrics
)
SELECT *, NULL::TEXT AS best_model, NULL::DOUBLE AS improvement FROM members
UNION ALL
SELECT 'ensemble', blend.oof_auc, blend.test_auc, NULL, model_key, blend.test_auc - members.test_auc
FROM blend JOIN members ON test_rank = 1
