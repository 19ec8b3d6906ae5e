-- The ids of more than one trip.
SELECT trip_id, count(DISTINCT pickup_datetime) AS trips, count(*) AS lake_rows,
    count(DISTINCT vendor_id) AS vendor_count,
    count(DISTINCT pickup_datetime) FILTER (is_anomaly) AS flagged_trips,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM scored_trips
GROUP BY trip_id
HAVING count(DISTINCT pickup_datetime) > 1
