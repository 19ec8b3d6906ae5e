-- What becomes of each partition's messages from its first arrival on 13 June.
-- uses: message_outcomes
SELECT partition_no, start_offset, max(msg_offset) AS last_offset, count(*) AS messages, count(is_anomaly) AS scored,
    count(*) FILTER (is_anomaly) AS anomalies, messages - scored AS rejected
FROM message_outcomes
JOIN (
    SELECT partition_no, min(msg_offset) AS start_offset
    FROM trip_messages
    WHERE broker_time >= TIMESTAMP '2025-06-13 00:00:00'
    GROUP BY partition_no) USING (partition_no)
WHERE msg_offset >= start_offset
GROUP BY partition_no, start_offset
