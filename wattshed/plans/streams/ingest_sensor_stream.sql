WITH messages AS (
    SELECT DISTINCT partition_id, message_offset, payload, TRY_CAST(payload AS JSON) AS j
    FROM topic_messages
    WHERE topic = 'grid.sensor.readings'
), judged AS (
    SELECT *, CASE
        WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN (TRY_CAST(j->>'time' AS TIMESTAMPTZ) IS NOT NULL
              AND regexp_full_match(j->>'time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')) IS NOT TRUE
            THEN 'bad_time'
        WHEN (j->>'sensor_id') IS NULL OR (j->>'reading_type') IS NULL THEN 'missing_field'
        WHEN NOT (json_type(j, '$.sensor_id') = 'VARCHAR' AND json_type(j, '$.reading_type') = 'VARCHAR'
                  AND coalesce(json_type(j, '$.station_name'), 'NULL') IN ('NULL', 'VARCHAR')
                  AND coalesce(json_type(j, '$.unit'), 'NULL') IN ('NULL', 'VARCHAR')
                  AND coalesce(json_type(j, '$.value'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
                  AND coalesce(json_type(j, '$.quality_flag'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT'))
            THEN 'wrong_type'
        WHEN length(j->>'sensor_id') > 50 OR length(j->>'reading_type') > 50
             OR length(j->>'station_name') > 100 OR length(j->>'unit') > 20 THEN 'too_long'
    END AS reason
    FROM messages
)
SELECT partition_id, message_offset, TRY_CAST(j->>'time' AS TIMESTAMPTZ) AS time,
       j->>'sensor_id' AS sensor_id, j->>'station_name' AS location, j->>'reading_type' AS reading_type,
       TRY_CAST(j->>'value' AS DOUBLE) AS value, j->>'unit' AS unit,
       if(json_exists(j, '$.quality_flag'), TRY_CAST(j->>'quality_flag' AS INT), 0) AS quality_flag
FROM judged
WHERE reason IS NULL
