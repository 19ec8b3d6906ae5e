-- The newest model's verdict on every feature row.
-- uses: usable_vectors as vectors, newest_model as models, verdicts
SELECT vector_id, anomaly_score IS NOT NULL AS usable, anomaly_score, is_anomaly
FROM feature_rows LEFT JOIN verdicts USING (features)
