-- Each vendor's alerts, cut at pauses of more than 30 minutes.
WITH alerts AS (
    SELECT vendor_id, trip_id, pickup_datetime, min(anomaly_score) AS score
    FROM scored_trips
    WHERE is_anomaly
    GROUP BY ALL),
pauses AS (
    SELECT *, pickup_datetime - lag(pickup_datetime) OVER (PARTITION BY vendor_id ORDER BY pickup_datetime) AS pause
    FROM alerts),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY vendor_id ORDER BY pickup_datetime) AS burst_no
    FROM pauses)
SELECT vendor_id, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, count(*) AS alerts,
    min(score) AS worst_score
FROM numbered
GROUP BY vendor_id, burst_no
