WITH kept AS (
    SELECT * FROM sensor_readings
    WHERE isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, time ORDER BY quality_flag NULLS LAST, value, reading_type) = 1
), banded AS (
    SELECT r.*, base,
           abs(TRY_CAST(value::VARCHAR AS DECIMAL(36, 18)) - TRY_CAST(base::VARCHAR AS DECIMAL(36, 18)))
               > TRY_CAST(half_width::VARCHAR AS DECIMAL(36, 18)) AS out_of_band
    FROM kept r LEFT JOIN reading_types USING (reading_type)
), linked AS (
    SELECT *, (lag(out_of_band) OVER w AND time <= lag(time) OVER w + INTERVAL 2 HOUR) IS TRUE AS continues
    FROM banded
    WINDOW w AS (PARTITION BY sensor_id ORDER BY time)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY sensor_id ORDER BY time) AS episode
    FROM linked
    WHERE out_of_band
)
SELECT sensor_id, min(time) AS start_time, max(time) AS end_time, count(*) AS reading_count,
       max(abs(value - base)) AS peak_deviation
FROM numbered
GROUP BY sensor_id, episode
