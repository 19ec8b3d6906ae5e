-- The messages whose trip was not heard of in the hour before.
-- uses: message_verdicts
SELECT partition_no, msg_offset, trip_id, pickup_datetime, tip_amount, is_anomaly, anomaly_score
FROM message_verdicts
WINDOW trip AS (PARTITION BY trip_id, pickup_datetime ORDER BY broker_time, partition_no, msg_offset)
QUALIFY coalesce(broker_time - lag(broker_time) OVER trip > INTERVAL 60 MINUTE, true)
