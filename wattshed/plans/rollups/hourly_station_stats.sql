WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
    FROM sensor_readings
    WHERE contains(sensor_id, '-')
)
SELECT date_trunc('hour', time) AS hour, regexp_replace(sensor_id, '-[^-]*$', '') AS station_id, reading_type,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS stddev_value,
       count(*) AS reading_count, count(*) FILTER (quality_flag > 0) AS flagged_count
FROM readings
GROUP BY ALL
