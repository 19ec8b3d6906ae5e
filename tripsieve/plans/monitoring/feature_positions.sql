-- The name at each position of a feature list, counted from 1.
SELECT *
FROM unnest([
    'fare_amount', 'trip_distance', 'duration_seconds', 'passenger_count', 'tip_amount',
    'fare_per_mile', 'fare_per_minute'
]) WITH ORDINALITY AS named(feature_name, place)
