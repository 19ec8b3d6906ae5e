-- How late each vendor's messages arrive.
-- uses: validate_messages
SELECT vendor_id, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 1800) AS over_30_minutes, count(*) FILTER (delay > 3600) AS over_60_minutes,
    list(delay ORDER BY delay)[(messages + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(99 * messages + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM (SELECT vendor_id, date_diff('microsecond', pickup_datetime, broker_time) / 1e6 AS delay FROM validate_messages)
GROUP BY vendor_id
