WITH loaded AS (
    SELECT *, CASE WHEN received_at < TIMESTAMPTZ '2024-03-06 10:20:00+00' THEN 1
                   WHEN received_at < TIMESTAMPTZ '2024-03-11 16:40:00+00' THEN 2
                   ELSE 3 END AS load_number
    FROM sensor_readings
)
SELECT date_trunc('hour', time) AS hour, sensor_id AS station_id, reading_type,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS reading_count,
       min(load_number) AS first_load, max(load_number) AS last_load
FROM loaded
GROUP BY ALL
