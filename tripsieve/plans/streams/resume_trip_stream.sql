-- After a restart, the lake still holds every valid message once.
-- uses: message_verdicts
SELECT partition_no, msg_offset, trip_id, is_anomaly, anomaly_score FROM message_verdicts
