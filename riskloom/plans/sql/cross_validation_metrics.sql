-- The means of each model's metrics over its folds.
-- uses: fold_metrics
SELECT model_key, count(*)::INT AS fold_count, avg(COLUMNS(* EXCLUDE (model_key, fold, customer_count)))
FROM fold_metrics
GROUP BY model_key
