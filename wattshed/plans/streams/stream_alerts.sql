WITH banded AS (
    SELECT r.*, base,
           abs(TRY_CAST(value::VARCHAR AS DECIMAL(36, 18)) - TRY_CAST(base::VARCHAR AS DECIMAL(36, 18)))
               > TRY_CAST(half_width::VARCHAR AS DECIMAL(36, 18)) AS out_of_band
    FROM sensor_readings r LEFT JOIN reading_types USING (reading_type)
)
SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, time) AS window_start, count(*) AS anomaly_count,
       count(*) FILTER (quality_flag > 0) AS flagged_count, count(*) FILTER (out_of_band) AS out_of_band_count,
       min(time) AS first_time, max(time) AS last_time
FROM banded
WHERE (quality_flag > 0 OR out_of_band) AND received_at < time + INTERVAL 2 HOUR
GROUP BY ALL
