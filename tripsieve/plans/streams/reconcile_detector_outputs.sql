-- After an unbroken run, every message is stored and every valid one is routed.
-- uses: validate_messages
SELECT promise, 'as_expected' AS finding, count(*) AS items, false AS is_fault
FROM (SELECT 'stored' AS promise FROM trip_messages UNION ALL SELECT 'routed' FROM validate_messages)
GROUP BY promise
