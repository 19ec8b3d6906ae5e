-- The lake holds every valid message, scored. An empty partition value reads back as null.
-- uses: message_verdicts
SELECT * EXCLUDE (broker_time, features, is_anomaly, anomaly_score) REPLACE (nullif(payment_type, '') AS payment_type),
    date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime))
        AS duration_seconds,
    is_anomaly, anomaly_score
FROM message_verdicts
