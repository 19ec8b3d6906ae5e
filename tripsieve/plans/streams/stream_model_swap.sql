-- Each valid message's verdict from the model in force on its arrival.
-- uses: message_vectors as vectors, every_model as models, verdicts
SELECT partition_no, msg_offset, trip_id, model_id, is_anomaly, anomaly_score
FROM (
    SELECT *, coalesce(
        (SELECT model_id FROM models WHERE trained_at <= broker_time ORDER BY trained_at DESC, model_id DESC LIMIT 1),
        (SELECT min(model_id) FROM models)) AS model_id
    FROM vectors)
JOIN verdicts USING (features, model_id)
