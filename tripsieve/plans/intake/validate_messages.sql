-- The messages that hold a valid trip.
-- uses: coerce_trips
SELECT partition_no, msg_offset, broker_time, typed.* EXCLUDE (partition_no, msg_offset)
FROM (
    SELECT *
    FROM coerce_trips
    WHERE COLUMNS(*) IS NOT NULL
      AND isfinite(COLUMNS('itude|_amount|trip_distance'))
      AND passenger_count BETWEEN 1 AND 9
      AND trip_distance >= 0
      AND tip_amount >= 0) AS typed
JOIN trip_messages USING (partition_no, msg_offset)
