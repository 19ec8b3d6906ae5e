-- Each message's value as text, or null unless it is one JSON object in UTF-8.
SELECT partition_no, msg_offset, broker_time,
    CASE WHEN encode(body) = msg_value AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS body
FROM (SELECT *, decode(msg_value, 'ignore') AS body FROM trip_messages)
