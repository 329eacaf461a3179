WITH expected AS (
    SELECT station_id, reading_type, station_id || '-' || upper(reading_type) AS sensor_id
    FROM (SELECT station_id, unnest((SELECT list(reading_type) FROM reading_types)) AS reading_type FROM grid_stations)
), heard AS (
    SELECT sensor_id, count(*) AS n, min(time) AS first_time, max(time) AS last_time
    FROM sensor_readings
    GROUP BY sensor_id
)
SELECT sensor_id, station_id, reading_type,
       CASE WHEN station_id IS NULL THEN 'unexpected' WHEN n IS NULL THEN 'silent' ELSE 'reporting' END AS status,
       coalesce(n, 0) AS reading_count, first_time, last_time
FROM expected FULL JOIN heard USING (sensor_id)
