-- The model inputs of each valid trip.
-- uses: validate_trips
SELECT row_id, fare_amount, trip_distance,
    date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 AS duration_seconds,
    passenger_count::DOUBLE AS passenger_count,
    tip_amount,
    fare_amount / greatest(trip_distance, 0.01) AS fare_per_mile,
    fare_amount / greatest(duration_seconds / 60, 0.01) AS fare_per_minute,
    date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) AS whole_seconds
FROM validate_trips
