WITH banded AS (
    SELECT r.*, base,
           abs(TRY_CAST(value::VARCHAR AS DECIMAL(36, 18)) - TRY_CAST(base::VARCHAR AS DECIMAL(36, 18)))
               > TRY_CAST(half_width::VARCHAR AS DECIMAL(36, 18)) AS out_of_band
    FROM sensor_readings r LEFT JOIN reading_types USING (reading_type)
), health AS (
    SELECT regexp_replace(sensor_id, '-[^-]*$', '') AS station_id, time::DATE AS day,
           count(out_of_band) AS usable_count,
           count(*) FILTER (NOT out_of_band AND coalesce(quality_flag, 0) <= 0) AS good_count,
           100 * good_count / nullif(usable_count, 0) AS health_index
    FROM banded
    WHERE contains(sensor_id, '-') AND time < TIMESTAMPTZ '2024-03-15 00:00:00+00'
    GROUP BY station_id, day
), lines AS (
    SELECT station_id, count(*) AS day_count,
           regr_slope(health_index, day - DATE '2024-03-15') AS slope,
           regr_intercept(health_index, day - DATE '2024-03-15') AS intercept
    FROM health
    WHERE health_index IS NOT NULL
    GROUP BY station_id
)
SELECT station_id, day_count,
       CASE WHEN day_count > 1 THEN if(abs(slope) <= 1e-9, 0, slope) END AS slope_per_day,
       CASE WHEN day_count > 1 THEN intercept END AS fitted_health,
       CASE WHEN slope_per_day < 0 THEN greatest((fitted_health - 50) / -slope_per_day, 0) END AS days_left
FROM lines
