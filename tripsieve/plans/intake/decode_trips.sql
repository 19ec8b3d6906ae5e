-- Every message as loosely typed columns.
-- uses: message_objects, message_fields
SELECT partition_no, msg_offset, body IS NULL AS malformed,
    texts['trip_id'] AS trip_id,
    texts['pickup_datetime'] AS pickup_datetime,
    texts['dropoff_datetime'] AS dropoff_datetime,
    numbers['fare_amount'] AS fare_amount,
    numbers['trip_distance'] AS trip_distance,
    numbers['passenger_count'] AS passenger_count,
    numbers['tip_amount'] AS tip_amount,
    numbers['total_amount'] AS total_amount,
    texts['payment_type'] AS payment_type,
    texts['vendor_id'] AS vendor_id,
    numbers['pickup_longitude'] AS pickup_longitude,
    numbers['pickup_latitude'] AS pickup_latitude,
    numbers['dropoff_longitude'] AS dropoff_longitude,
    numbers['dropoff_latitude'] AS dropoff_latitude
FROM message_objects
LEFT JOIN (
    SELECT partition_no, msg_offset,
        map_from_entries(list((key_name, content ->> '$'))) AS texts,
        map_from_entries(list((key_name, CASE WHEN json_type = 'number' THEN content::VARCHAR::DOUBLE END))) AS numbers
    FROM message_fields
    GROUP BY ALL) USING (partition_no, msg_offset)
