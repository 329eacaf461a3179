WITH readings AS (
    SELECT time, sensor_id, reading_type, value,
           CASE WHEN contains(sensor_id, '-') THEN regexp_replace(sensor_id, '-[^-]*$', '') END AS station_id
    FROM sensor_readings
)
SELECT r.*, station_name, station_type, capacity_mw, region, s.station_id IS NOT NULL AS registered
FROM readings r LEFT JOIN grid_stations s ON r.station_id = s.station_id
