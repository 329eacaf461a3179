WITH readings AS (
    SELECT *, CASE WHEN contains(sensor_id, '-') THEN regexp_replace(sensor_id, '-[^-]*$', '') END AS station_id
    FROM sensor_readings
)
SELECT 'grid.sensor.readings' AS topic, time, station_id, station_name, sensor_id,
       CASE WHEN isfinite(value) THEN value END AS amount, 8 AS field_count
FROM readings LEFT JOIN grid_stations USING (station_id)
UNION ALL
SELECT 'grid.power.generation', time, station_id, station_name, NULL,
       CASE WHEN isfinite(generation_mw) THEN generation_mw END, 7
FROM power_generation LEFT JOIN grid_stations USING (station_id)
