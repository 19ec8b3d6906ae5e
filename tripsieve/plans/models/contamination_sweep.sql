-- The alerts that each contamination setting would raise.
-- uses: trip_verdicts
WITH settings AS (
    SELECT unnest([1, 2, 5, 10, 20, 50]) AS contamination_pct,
        unnest(quantile_cont(anomaly_score, [0.01, 0.02, 0.05, 0.1, 0.2, 0.5])) AS threshold
    FROM trip_verdicts),
judged AS (
    -- The margin keeps the rounding of quantile_cont from flagging a score that equals the threshold.
    SELECT contamination_pct, threshold, anomaly_score < threshold - 1e-15 AS alert, label <> 'normal' AS positive
    FROM settings LEFT JOIN (SELECT * FROM trip_verdicts LEFT JOIN trip_labels USING (row_id)) ON true)
SELECT contamination_pct, threshold,
    count(*) FILTER (alert) AS flagged,
    count(*) FILTER (alert AND positive) AS true_alerts,
    count(*) FILTER (alert AND NOT positive) AS false_alerts,
    count(*) FILTER (NOT alert AND positive) AS missed,
    true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
    true_alerts / nullif(true_alerts + missed, 0) AS alert_recall
FROM judged
GROUP BY contamination_pct, threshold
