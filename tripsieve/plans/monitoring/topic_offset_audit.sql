-- Gaps, silences and load per partition.
SELECT partition_no, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (jump > 1) AS gaps,
    coalesce(sum(jump - 1), 0)::BIGINT AS missing_offsets,
    max(pause) / 1e6 AS longest_silence_seconds,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    messages / avg(messages) OVER () AS load_ratio
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER in_order AS jump,
        date_diff('microsecond', lag(broker_time) OVER in_order, broker_time) AS pause
    FROM trip_messages
    WINDOW in_order AS (PARTITION BY partition_no ORDER BY msg_offset))
GROUP BY partition_no
