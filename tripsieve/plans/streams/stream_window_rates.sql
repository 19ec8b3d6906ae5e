-- The timely trips per sliding hour and payment type.
-- uses: message_verdicts
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(15 * back) AS window_start, payment_type,
    count(*) AS trips, count(*) FILTER (is_anomaly) AS anomalies, anomalies / trips AS anomaly_rate,
    min(anomaly_score) AS worst_score
FROM message_verdicts, range(4) AS steps(back)
WHERE pickup_datetime BETWEEN broker_time - INTERVAL 60 MINUTE AND broker_time + INTERVAL 60 MINUTE
GROUP BY window_start, payment_type
