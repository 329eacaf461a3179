WITH banded AS (
    SELECT r.*, base,
           abs(TRY_CAST(value::VARCHAR AS DECIMAL(36, 18)) - TRY_CAST(base::VARCHAR AS DECIMAL(36, 18)))
               > TRY_CAST(half_width::VARCHAR AS DECIMAL(36, 18)) AS out_of_band
    FROM sensor_readings r LEFT JOIN reading_types USING (reading_type)
), readings AS (
    SELECT *, regexp_replace(sensor_id, '-[^-]*$', '') AS station FROM banded WHERE contains(sensor_id, '-')
)
SELECT outage_id, station_id, start_time, count(time) AS reading_count,
       count(*) FILTER (quality_flag > 0) AS flagged_count, count(*) FILTER (out_of_band) AS out_of_band_count,
       min(time) FILTER (quality_flag > 0 OR out_of_band) AS first_warning_time
FROM outages LEFT JOIN readings ON station = station_id AND time >= start_time - INTERVAL 24 HOUR AND time < start_time
GROUP BY ALL
