-- The well-formed messages with record types.
-- uses: decode_trips
SELECT partition_no, msg_offset, trip_id,
    times[1] AS pickup_datetime, times[2] AS dropoff_datetime,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    try_cast(trunc(passenger_count) AS INTEGER) AS passenger_count,
    printf('%.2f', trip_distance)::DOUBLE AS trip_distance,
    printf('%.2f', fare_amount)::DOUBLE AS fare_amount,
    tip_amount,
    printf('%.2f', total_amount)::DOUBLE AS total_amount,
    payment_type, vendor_id
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(regexp_extract(t, '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
                - coalesce(try_cast(ltrim(regexp_extract(t, '[+-]\d\d:\d\d$'), '+') AS INTERVAL), INTERVAL 0 HOUR)
        END FOR t IN [pickup_datetime, dropoff_datetime]] AS times
    FROM decode_trips
    WHERE NOT malformed)
