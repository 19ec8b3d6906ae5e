-- The features of each valid trip as a list.
-- uses: trip_features
SELECT row_id,
    [fare_amount, trip_distance, duration_seconds, passenger_count, tip_amount, fare_per_mile, fare_per_minute]
        AS features
FROM trip_features
