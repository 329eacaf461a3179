WITH kept AS (
    SELECT * FROM sensor_readings
    WHERE isfinite(value) AND lower(reading_type) <> 'breaker_state'
    QUALIFY row_number() OVER (PARTITION BY sensor_id, time ORDER BY quality_flag NULLS LAST, value) = 1
), numbered AS (
    SELECT *, time = max(time) OVER (PARTITION BY sensor_id) AS is_last,
           row_number() OVER (PARTITION BY sensor_id ORDER BY time)
               - row_number() OVER (PARTITION BY sensor_id, value ORDER BY time) AS stretch
    FROM kept
)
SELECT sensor_id, min(time) AS start_time, max(time) AS end_time, count(*) AS reading_count, value,
       bool_or(is_last) AS ongoing
FROM numbered
GROUP BY sensor_id, value, stretch
HAVING count(*) >= 10
