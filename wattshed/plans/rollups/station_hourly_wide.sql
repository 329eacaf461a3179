WITH measured AS (
    SELECT regexp_replace(sensor_id, '-[^-]*$', '') AS station_id, date_trunc('hour', time) AS hour,
           avg(value) FILTER (reading_type = 'voltage') AS voltage_kv,
           avg(value) FILTER (reading_type = 'current') AS current_a,
           avg(value) FILTER (reading_type = 'frequency') AS frequency_hz,
           avg(value) FILTER (reading_type = 'power_factor') AS power_factor,
           avg(value) FILTER (reading_type = 'temperature') AS temperature_c
    FROM sensor_readings
    WHERE contains(sensor_id, '-') AND isfinite(value)
    GROUP BY ALL
), produced AS (
    SELECT station_id, date_trunc('hour', time) AS hour, avg(generation_mw) AS generation_mw
    FROM power_generation
    WHERE isfinite(generation_mw)
    GROUP BY ALL
)
SELECT *
FROM measured FULL JOIN produced USING (station_id, hour)
WHERE coalesce(voltage_kv, current_a, frequency_hz, power_factor, temperature_c, generation_mw) IS NOT NULL
