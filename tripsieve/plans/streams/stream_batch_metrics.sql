-- The figures of every 30 seconds of arrivals.
-- uses: message_outcomes
SELECT time_bucket(INTERVAL 30 SECOND, broker_time) AS slice_start, count(is_anomaly) AS total,
    count(*) FILTER (is_anomaly) AS anomalies, count(*) - total AS rejected,
    printf('%.1f', 100 * anomalies / greatest(total, 1))::DOUBLE AS rate_pct
FROM message_outcomes
GROUP BY slice_start
