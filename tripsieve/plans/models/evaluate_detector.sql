-- What each model flags of each label.
-- uses: labelled_vectors as vectors, every_model as models, verdicts
SELECT model_id, label, count(*) AS trips, count(*) FILTER (is_anomaly) AS flagged,
    flagged / trips AS flagged_share,
    avg(anomaly_score) AS mean_score,
    flagged / nullif(sum(flagged) OVER (PARTITION BY model_id), 0) AS alert_share
FROM vectors JOIN verdicts USING (features)
GROUP BY model_id, label
