-- The latest row of each trip.
SELECT * REPLACE (nullif(payment_type, '') AS payment_type), count(*) OVER trip AS copies
FROM scored_trips AS lake
WINDOW trip AS (PARTITION BY trip_id, pickup_datetime)
QUALIFY 1 = row_number() OVER (trip ORDER BY
    batch_id DESC, dropoff_datetime DESC, pickup_longitude DESC, pickup_latitude DESC, dropoff_longitude DESC,
    dropoff_latitude DESC, passenger_count DESC, trip_distance DESC, fare_amount DESC, tip_amount DESC,
    total_amount DESC, lake.payment_type DESC, vendor_id DESC, is_anomaly DESC, anomaly_score DESC)
