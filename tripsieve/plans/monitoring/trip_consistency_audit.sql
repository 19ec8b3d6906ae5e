-- Each vendor's implausible trips.
-- uses: validate_trips
SELECT vendor_id, count(*) AS trips, count(*) FILTER (mismatch) AS total_mismatch,
    count(*) FILTER (backwards) AS bad_duration, count(*) FILTER (refund) AS negative_fare,
    count(*) FILTER (standing) AS zero_distance, count(*) FILTER (outside) AS outside_area,
    count(*) FILTER (mismatch OR backwards OR refund OR standing OR outside) AS any_issue
FROM (
    SELECT vendor_id, abs(total_amount - (fare_amount + tip_amount)) > 0.015 AS mismatch,
        dropoff_datetime <= pickup_datetime AS backwards, fare_amount < 0 AS refund, trip_distance = 0 AS standing,
        least(pickup_longitude, dropoff_longitude) < -74.02 OR greatest(pickup_longitude, dropoff_longitude) > -73.93
            OR least(pickup_latitude, dropoff_latitude) < 40.68 OR greatest(pickup_latitude, dropoff_latitude) > 40.85
            AS outside
    FROM validate_trips)
GROUP BY vendor_id
