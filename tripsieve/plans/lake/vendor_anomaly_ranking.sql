-- The vendors by their flagged trips.
SELECT vendor_id, count(*) AS trips, count(*) FILTER (flagged) AS anomalies, anomalies / trips AS anomaly_rate,
    anomaly_rate / nullif(sum(anomalies) OVER () / sum(count(*)) OVER (), 0) AS lift,
    rank() OVER (ORDER BY anomalies DESC) AS vendor_rank
FROM (SELECT vendor_id, bool_or(is_anomaly) AS flagged FROM scored_trips GROUP BY vendor_id, trip_id, pickup_datetime)
GROUP BY vendor_id
