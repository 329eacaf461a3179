WITH kept AS (
    SELECT * FROM sensor_readings
    WHERE isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, time ORDER BY quality_flag NULLS LAST, value) = 1
), bucketed AS (
    SELECT sensor_id, time, date_trunc('day', time) + to_hours(hour(time) // 6 * 6) AS bucket_start, value FROM kept
)
SELECT *
FROM bucketed
QUALIFY 1 IN (row_number() OVER (PARTITION BY sensor_id, bucket_start ORDER BY time),
              row_number() OVER (PARTITION BY sensor_id, bucket_start ORDER BY time DESC),
              row_number() OVER (PARTITION BY sensor_id, bucket_start ORDER BY value, time),
              row_number() OVER (PARTITION BY sensor_id, bucket_start ORDER BY value DESC, time))
