-- The invalid messages and their faults.
-- uses: validate_messages
WITH faults AS (
    SELECT partition_no, msg_offset,
        field_name || CASE
            WHEN content IS NULL THEN ':missing'
            WHEN regexp_matches(field_name, '_datetime|payment_type|_id') THEN NULL
            WHEN NOT isfinite(content::DOUBLE) THEN ':not_finite'
            WHEN field_name = 'passenger_count' AND content::DOUBLE NOT BETWEEN 1 AND 9 THEN ':out_of_range'
            WHEN field_name IN ('trip_distance', 'tip_amount') AND content::DOUBLE < 0 THEN ':out_of_range'
        END AS fault
    FROM (SELECT partition_no, msg_offset, COLUMNS(* EXCLUDE (partition_no, msg_offset))::VARCHAR FROM coerce_trips)
    UNPIVOT INCLUDE NULLS (content FOR field_name IN (COLUMNS(* EXCLUDE (partition_no, msg_offset)))))
SELECT partition_no, msg_offset, broker_time, octet_length(msg_value) AS value_bytes,
    coalesce(string_agg(fault, ',' ORDER BY fault), 'malformed') AS reasons
FROM (SELECT * FROM trip_messages ANTI JOIN validate_messages USING (partition_no, msg_offset))
LEFT JOIN faults USING (partition_no, msg_offset)
GROUP BY ALL
