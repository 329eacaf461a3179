WITH expected AS (
    SELECT station_id, reading_type, station_id || '-' || upper(reading_type) AS sensor_id
    FROM (SELECT station_id, unnest((SELECT list(reading_type) FROM reading_types)) AS reading_type FROM grid_stations)
), latest AS (
    SELECT sensor_id, time, value, quality_flag
    FROM sensor_readings
    WHERE time <= TIMESTAMPTZ '2024-03-14 23:45:00+00'
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY time DESC, value NULLS LAST, quality_flag NULLS LAST) = 1
), board AS (
    SELECT * FROM expected LEFT JOIN latest USING (sensor_id)
), banded AS (
    SELECT r.*, base,
           abs(TRY_CAST(value::VARCHAR AS DECIMAL(36, 18)) - TRY_CAST(base::VARCHAR AS DECIMAL(36, 18)))
               > TRY_CAST(half_width::VARCHAR AS DECIMAL(36, 18)) AS out_of_band
    FROM board r LEFT JOIN reading_types USING (reading_type)
)
SELECT station_id, reading_type, sensor_id, time AS last_time, value AS last_value,
       CASE WHEN time IS NULL THEN 'missing'
            WHEN time < TIMESTAMPTZ '2024-03-14 22:45:00+00' THEN 'stale'
            WHEN quality_flag > 0 OR out_of_band THEN 'anomalous'
            ELSE 'ok' END AS state
FROM banded
