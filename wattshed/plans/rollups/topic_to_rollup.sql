WITH messages AS (
    SELECT DISTINCT partition_id, message_offset, logged_at, TRY_CAST(payload AS JSON) AS j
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
), stored AS (
    SELECT logged_at, TRY_CAST(j->>'time' AS TIMESTAMPTZ) AS time, j->>'sensor_id' AS sensor_id,
           j->>'reading_type' AS reading_type, TRY_CAST(j->>'value' AS DOUBLE) AS value,
           TRY_CAST(j->>'quality_flag' AS INT) AS quality_flag
    FROM judged WHERE reason IS NULL
), runs(run, run_time) AS (
    VALUES (1, TIMESTAMPTZ '2024-03-14 22:00:00+00'), (2, TIMESTAMPTZ '2024-03-14 23:45:00+00'),
           (3, TIMESTAMPTZ '2024-03-15 00:00:00+00')
), seen AS (
    SELECT * FROM runs JOIN stored ON logged_at <= run_time OR run = 3
), checks AS (
    SELECT run_time, count(*) FILTER (time > run_time - INTERVAL 1 HOUR) AS recent_count,
           count(*) FILTER (time > run_time - INTERVAL 1 HOUR AND quality_flag > 0) AS anomaly_count
    FROM seen GROUP BY run_time
), written AS (
    SELECT date_trunc('hour', time) AS hour, sensor_id AS station_id, reading_type, avg(value) AS avg_value,
           min(value) AS min_value, max(value) AS max_value, count(*) AS reading_count, run_time
    FROM seen WHERE run = 1 OR time > run_time - INTERVAL 2 HOUR GROUP BY ALL
)
SELECT * FROM written JOIN checks USING (run_time)
QUALIFY run_time = max(run_time) OVER (PARTITION BY hour, station_id, reading_type)
