-- Each vendor's ten strangest flagged trips.
SELECT vendor_id,
    (row_number() OVER (PARTITION BY vendor_id ORDER BY score, pickup_datetime, trip_id))::INTEGER AS queue_no,
    trip_id, pickup_datetime, score AS anomaly_score, fare AS fare_amount
FROM (
    SELECT vendor_id, trip_id, pickup_datetime, min(anomaly_score) AS score, max(fare_amount) AS fare
    FROM scored_trips
    WHERE is_anomaly
    GROUP BY ALL)
QUALIFY queue_no <= 10
