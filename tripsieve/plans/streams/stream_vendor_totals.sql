-- Each vendor's totals and last alert.
-- uses: message_verdicts
SELECT vendor_id, count(*) AS trips, count(*) FILTER (is_anomaly) AS anomalies,
    coalesce(sum(fare_amount) FILTER (is_anomaly), 0) AS flagged_fare_sum, min(anomaly_score) AS worst_score,
    max(broker_time) FILTER (is_anomaly) AS last_alert_time,
    last(trip_id ORDER BY broker_time, partition_no, msg_offset) FILTER (is_anomaly) AS last_alert_trip
FROM message_verdicts
GROUP BY vendor_id
