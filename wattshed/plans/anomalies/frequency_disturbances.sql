WITH means AS (
    SELECT date_trunc('minute', time) AS minute, sensor_id, avg(value) AS mean
    FROM sensor_readings
    WHERE reading_type = 'frequency' AND isfinite(value) AND coalesce(quality_flag, 0) <= 0
    GROUP BY ALL
), disturbed AS (
    SELECT minute, median(mean) AS hz FROM means GROUP BY minute HAVING abs(hz - 60) > 0.100000001
), numbered AS (
    SELECT *, minute - to_minutes(row_number() OVER (ORDER BY minute)) AS event FROM disturbed
)
SELECT min(minute) AS start_time, count(DISTINCT minute) AS minute_count, min(hz) AS lowest_hz,
       max(hz) AS highest_hz, count(DISTINCT sensor_id) AS sensor_count
FROM numbered JOIN means USING (minute)
GROUP BY event
