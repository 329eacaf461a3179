WITH kept AS (
    SELECT * FROM sensor_readings
    WHERE isfinite(value)
      AND length(sensor_id) <= 50 AND length(reading_type) <= 50
      AND coalesce(length(location), 0) <= 100 AND coalesce(length(unit), 0) <= 20
    QUALIFY row_number() OVER (PARTITION BY sensor_id, time ORDER BY quality_flag NULLS LAST, value, reading_type) = 1
), banded AS (
    SELECT r.*, base,
           abs(TRY_CAST(value::VARCHAR AS DECIMAL(36, 18)) - TRY_CAST(base::VARCHAR AS DECIMAL(36, 18)))
               > TRY_CAST(half_width::VARCHAR AS DECIMAL(36, 18)) AS out_of_band
    FROM kept r LEFT JOIN reading_types USING (reading_type)
)
SELECT sensor_id, time, reading_type, value, quality_flag, value - base AS deviation, out_of_band
FROM banded
