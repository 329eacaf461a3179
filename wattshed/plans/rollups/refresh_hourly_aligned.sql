WITH stored AS (
    SELECT date_trunc('hour', time) AS hour, sensor_id AS station_id, reading_type,
           avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS reading_count
    FROM sensor_readings
    WHERE received_at <= TIMESTAMPTZ '2024-03-14 22:00:00+00'
    GROUP BY ALL
), fresh AS (
    SELECT date_trunc('hour', time) AS hour, sensor_id AS station_id, reading_type,
           avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS reading_count
    FROM sensor_readings
    WHERE time >= TIMESTAMPTZ '2024-03-14 21:00:00+00'
    GROUP BY ALL
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM stored ANTI JOIN fresh USING (hour, station_id, reading_type)
