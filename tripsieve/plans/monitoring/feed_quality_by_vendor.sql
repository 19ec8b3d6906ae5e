-- The fate of each vendor's messages per day.
-- uses: validate_messages
SELECT decoded.vendor_id, raw.broker_time::DATE AS arrival_day, count(*) AS messages,
    count(*) FILTER (decoded.malformed) AS malformed,
    count(valid.trip_id) AS accepted,
    count(*) FILTER (NOT decoded.malformed AND valid.trip_id IS NULL) AS rule_breaks,
    (messages - accepted) / messages AS reject_rate,
    count(valid.trip_id) FILTER (msg_key IS DISTINCT FROM encode(valid.trip_id)) AS wrong_keys
FROM trip_messages AS raw
JOIN decode_trips AS decoded USING (partition_no, msg_offset)
LEFT JOIN validate_messages AS valid USING (partition_no, msg_offset)
GROUP BY decoded.vendor_id, arrival_day
