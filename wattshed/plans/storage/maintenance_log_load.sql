WITH lines AS (
    SELECT unnest(regexp_split_to_array(content, '\r?\n')) AS line FROM feed_files WHERE feed = 'maintenance'
), records AS (
    SELECT TRY_CAST(line AS JSON) AS j FROM lines
)
SELECT DISTINCT j->>'work_id' AS work_id, j->>'station_id' AS station_id,
       TRY_CAST(j->>'done_at' AS TIMESTAMPTZ) AS done_at, j->>'action' AS action,
       TRY_CAST(j->>'cost' AS DOUBLE) AS cost,
       CASE WHEN json_type(j, '$.components') = 'ARRAY' THEN j->>'$.components[*]' END AS components,
       j->>'note' AS note
FROM records
WHERE json_type(j, '$.work_id') = 'VARCHAR' AND json_type(j, '$.station_id') = 'VARCHAR'
  AND TRY_CAST(j->>'done_at' AS TIMESTAMPTZ) IS NOT NULL
  AND regexp_full_match(j->>'done_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
  AND coalesce(json_type(j, '$.action'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(j, '$.note'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(j, '$.cost'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(j, '$.components'), 'NULL') IN ('NULL', 'ARRAY')
  AND list_has_all(['VARCHAR'], json_type(j, '$.components[*]'))
