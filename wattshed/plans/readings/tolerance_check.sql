WITH banded AS (
    SELECT r.*, base,
           abs(TRY_CAST(value::VARCHAR AS DECIMAL(36, 18)) - TRY_CAST(base::VARCHAR AS DECIMAL(36, 18)))
               > TRY_CAST(half_width::VARCHAR AS DECIMAL(36, 18)) AS out_of_band
    FROM sensor_readings r LEFT JOIN reading_types USING (reading_type)
)
SELECT time, sensor_id, reading_type, value, quality_flag,
       CASE WHEN isfinite(value) THEN value - base END AS deviation, out_of_band
FROM banded
