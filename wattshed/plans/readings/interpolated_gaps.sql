WITH kept AS (
    SELECT * FROM sensor_readings
    WHERE isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, time ORDER BY quality_flag NULLS LAST, value) = 1
), means AS (
    SELECT sensor_id, date_trunc('hour', time) AS hour, avg(value) AS value FROM kept GROUP BY ALL
), gaps AS (
    SELECT *, lead(value) OVER w AS next_value, date_diff('hour', hour, lead(hour) OVER w) AS span
    FROM means
    WINDOW w AS (PARTITION BY sensor_id ORDER BY hour)
)
SELECT *, false AS is_interpolated FROM means
UNION ALL
SELECT sensor_id, hour + to_hours(k), value + (next_value - value) * k / span, true
FROM (SELECT *, unnest(range(1, span)) AS k FROM gaps WHERE span <= 7)
