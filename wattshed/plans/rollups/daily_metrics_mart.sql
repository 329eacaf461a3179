WITH readings AS (
    SELECT time::DATE AS day, regexp_replace(sensor_id, '-[^-]*$', '') AS station_id, reading_type,
           quality_flag, CASE WHEN isfinite(value) THEN value END AS value
    FROM sensor_readings
    WHERE contains(sensor_id, '-')
), scoped AS (
    SELECT *, 'station' AS level, station_id AS scope FROM readings
    UNION ALL
    SELECT r.*, 'region', coalesce(region, 'unknown') FROM readings r LEFT JOIN grid_stations USING (station_id)
    UNION ALL
    SELECT *, 'system', 'all' FROM readings
)
SELECT day, level, scope, reading_type,
       count(*) AS reading_count, count(*) FILTER (quality_flag > 0) AS flagged_count,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM scoped
GROUP BY ALL
