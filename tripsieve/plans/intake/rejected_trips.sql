-- Each faulty field of trips.
SELECT row_id, field_name, broken_rule, trip_id, (count(*) OVER (PARTITION BY row_id))::INTEGER AS faults
FROM (
    SELECT row_id, trip_id, field_name,
        CASE
            WHEN content IS NULL THEN 'missing'
            WHEN regexp_matches(field_name, '_datetime|payment_type|vendor_id') THEN NULL
            WHEN NOT isfinite(content::DOUBLE) THEN 'not_finite'
            WHEN field_name = 'passenger_count' AND content::DOUBLE NOT BETWEEN 1 AND 9 THEN 'out_of_range'
            WHEN field_name = 'trip_distance' AND printf('%.2f', content::DOUBLE)::DOUBLE < 0 THEN 'out_of_range'
            WHEN field_name = 'tip_amount' AND content::DOUBLE < 0 THEN 'out_of_range'
        END AS broken_rule
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM trips)
    UNPIVOT INCLUDE NULLS (content FOR field_name IN (COLUMNS(* EXCLUDE (row_id, trip_id)))))
WHERE broken_rule IS NOT NULL
