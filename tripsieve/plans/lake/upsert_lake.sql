-- The compacted lake with each trip's last message merged in.
-- uses: compact_lake, message_verdicts
WITH changes AS (
    SELECT * EXCLUDE (partition_no, msg_offset, broker_time, features)
        REPLACE (nullif(payment_type, '') AS payment_type)
    FROM message_verdicts
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trip_id, pickup_datetime ORDER BY broker_time DESC, partition_no DESC, msg_offset DESC))
SELECT * EXCLUDE (batch_id, copies), 'kept' AS merge_action
FROM compact_lake ANTI JOIN changes USING (trip_id, pickup_datetime)
UNION ALL
SELECT changes.*, if(copies IS NULL, 'inserted', 'updated')
FROM changes LEFT JOIN compact_lake USING (trip_id, pickup_datetime)
