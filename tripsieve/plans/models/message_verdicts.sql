-- Each valid message with the newest model's verdict.
-- uses: message_vectors as vectors, newest_model as models, verdicts
SELECT vectors.*, is_anomaly, anomaly_score FROM vectors JOIN verdicts USING (features)
