-- The keys and value types in use.
-- uses: message_fields
SELECT key_name, json_type, count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    key_name IN (
        'trip_id', 'pickup_datetime', 'dropoff_datetime', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude',
        'dropoff_latitude', 'passenger_count', 'trip_distance', 'fare_amount', 'tip_amount', 'total_amount',
        'payment_type', 'vendor_id') AS in_schema
FROM message_fields
GROUP BY key_name, json_type
