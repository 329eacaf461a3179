SELECT date_trunc('hour', time) AS hour, sensor_id AS station_id, reading_type,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS reading_count
FROM sensor_readings
GROUP BY ALL
