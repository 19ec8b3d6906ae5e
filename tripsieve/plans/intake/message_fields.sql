-- The top-level keys of each message that is one JSON object; of a repeated key, the last.
-- uses: message_objects
SELECT partition_no, msg_offset, broker_time, field.key AS key_name, field.value AS content,
    CASE
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN field.type = 'VARCHAR' THEN 'string'
        ELSE lower(field.type)
    END AS json_type
FROM message_objects, json_each(body) AS field
QUALIFY row_number() OVER (PARTITION BY partition_no, msg_offset, field.key ORDER BY field.id DESC) = 1
