-- Every message with its flag, which is null if it is invalid.
-- uses: message_verdicts
SELECT partition_no, msg_offset, trip_messages.broker_time, is_anomaly
FROM trip_messages LEFT JOIN message_verdicts USING (partition_no, msg_offset)
