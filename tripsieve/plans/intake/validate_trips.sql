-- The rows of trips that fit the record. printf rounds from the exact binary value.
SELECT *
FROM (
    SELECT * REPLACE (
        printf('%.2f', trip_distance)::DOUBLE AS trip_distance,
        printf('%.2f', fare_amount)::DOUBLE AS fare_amount,
        printf('%.2f', total_amount)::DOUBLE AS total_amount)
    FROM trips)
WHERE COLUMNS('_datetime|payment_type|vendor_id') IS NOT NULL
  AND isfinite(COLUMNS('itude|_amount|trip_distance'))
  AND passenger_count BETWEEN 1 AND 9
  AND trip_distance >= 0
  AND tip_amount >= 0
