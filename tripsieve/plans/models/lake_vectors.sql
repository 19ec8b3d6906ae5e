-- Each row of the lake with its features as a list.
SELECT * EXCLUDE (seconds), [
    fare_amount, trip_distance, seconds, passenger_count, tip_amount,
    fare_amount / greatest(trip_distance, 0.01), fare_amount / greatest(seconds / 60, 0.01)] AS features
FROM (SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 AS seconds FROM scored_trips)
