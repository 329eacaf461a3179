WITH banded AS (
    SELECT r.*, base,
           abs(TRY_CAST(value::VARCHAR AS DECIMAL(36, 18)) - TRY_CAST(base::VARCHAR AS DECIMAL(36, 18)))
               > TRY_CAST(half_width::VARCHAR AS DECIMAL(36, 18)) AS out_of_band
    FROM sensor_readings r LEFT JOIN reading_types USING (reading_type)
)
SELECT regexp_replace(sensor_id, '-[^-]*$', '') AS station_id, time::DATE AS day,
       count(out_of_band) AS usable_count,
       count(*) FILTER (NOT out_of_band AND coalesce(quality_flag, 0) <= 0) AS good_count,
       100 * good_count / nullif(usable_count, 0) AS health_index
FROM banded
WHERE contains(sensor_id, '-')
GROUP BY station_id, day
