WITH messages AS (
    SELECT DISTINCT partition_id, message_offset, payload, TRY_CAST(payload AS JSON) AS j
    FROM topic_messages
    WHERE topic = 'grid.power.demand'
)
SELECT partition_id, message_offset, TRY_CAST(j->>'time' AS TIMESTAMPTZ) AS time, j->>'region' AS region,
       TRY_CAST(j->>'demand_mw' AS DOUBLE) AS demand_mw,
       TRY_CAST(j->>'temperature_c' AS DOUBLE) AS temperature_c,
       TRY_CAST(j->>'forecast_demand_mw' AS DOUBLE) AS forecast_demand_mw
FROM messages
WHERE TRY_CAST(j->>'time' AS TIMESTAMPTZ) IS NOT NULL
  AND regexp_full_match(j->>'time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
  AND json_type(j, '$.region') = 'VARCHAR' AND length(j->>'region') <= 100
  AND coalesce(json_type(j, '$.demand_mw'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(j, '$.temperature_c'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(j, '$.forecast_demand_mw'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
