-- Each row's stored verdict beside the newest model's.
-- uses: lake_vectors as vectors, newest_model as models, verdicts
SELECT trip_id, pickup_datetime, batch_id,
    date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime))
        AS duration_seconds,
    vectors.anomaly_score AS old_score, vectors.is_anomaly AS old_flag, verdicts.anomaly_score, verdicts.is_anomaly,
    CASE WHEN old_flag = verdicts.is_anomaly THEN 'same' WHEN old_flag THEN 'cleared' ELSE 'raised' END AS flag_change
FROM vectors JOIN verdicts USING (features)
