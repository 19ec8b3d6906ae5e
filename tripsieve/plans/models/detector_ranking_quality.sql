-- Each model's ROC AUC and average precision.
-- uses: labelled_vectors as vectors, every_model as models, verdicts
WITH ranked AS (
    SELECT model_id, label <> 'normal' AS positive,
        count(*) OVER rising AS at_or_below,
        count(*) FILTER (positive) OVER rising AS positives_at_or_below,
        count(*) FILTER (positive) OVER (PARTITION BY model_id, anomaly_score) AS positives_tied
    FROM vectors JOIN verdicts USING (features)
    WINDOW rising AS (PARTITION BY model_id ORDER BY anomaly_score))
SELECT model_id, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
    avg(positives_at_or_below - positives_tied / 2) FILTER (NOT positive) / nullif(positives, 0) AS roc_auc,
    if(negatives > 0, avg(positives_at_or_below / at_or_below) FILTER (positive), NULL) AS average_precision
FROM models LEFT JOIN ranked USING (model_id)
GROUP BY model_id
