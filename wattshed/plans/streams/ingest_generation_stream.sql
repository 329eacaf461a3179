WITH messages AS (
    SELECT DISTINCT partition_id, message_offset, payload, TRY_CAST(payload AS JSON) AS j
    FROM topic_messages
    WHERE topic = 'grid.power.generation'
)
SELECT partition_id, message_offset, TRY_CAST(j->>'time' AS TIMESTAMPTZ) AS time, j->>'station_id' AS station_id,
       TRY_CAST(j->>'generation_mw' AS DOUBLE) AS generation_mw,
       TRY_CAST(j->>'capacity_factor' AS DOUBLE) AS capacity_factor,
       j->>'station_type' AS fuel_type, NULL::DOUBLE AS emissions_tons
FROM messages
WHERE TRY_CAST(j->>'time' AS TIMESTAMPTZ) IS NOT NULL
  AND regexp_full_match(j->>'time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
  AND json_type(j, '$.station_id') = 'VARCHAR' AND length(j->>'station_id') <= 50
  AND coalesce(json_type(j, '$.station_type'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(length(j->>'station_type'), 0) <= 50
  AND coalesce(json_type(j, '$.generation_mw'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(j, '$.capacity_factor'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
