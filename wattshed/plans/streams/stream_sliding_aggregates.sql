WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           reading_type, quality_flag, CASE WHEN isfinite(value) THEN value END AS value
    FROM sensor_readings
    WHERE received_at < time + INTERVAL 2 HOUR
)
SELECT window_start, reading_type, count(*) AS reading_count, count(*) FILTER (quality_flag > 0) AS flagged_count,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM windowed
GROUP BY ALL
