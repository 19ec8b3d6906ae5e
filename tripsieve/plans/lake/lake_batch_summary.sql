-- The figures of each batch.
SELECT batch_id, count(*) AS total, count(*) FILTER (is_anomaly) AS anomalies, total - anomalies AS normals,
    printf('%.1f', 100 * anomalies / total)::DOUBLE AS rate_pct,
    total - count(DISTINCT lake) AS repeated_rows
FROM scored_trips AS lake
GROUP BY batch_id
