WITH kept AS (
    SELECT * FROM sensor_readings
    WHERE isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, time ORDER BY quality_flag NULLS LAST, value, reading_type) = 1
), recent AS (
    SELECT sensor_id, time, value, list_reverse(list(value) OVER w) AS v, list_reverse(list(base) OVER w) AS b
    FROM kept LEFT JOIN reading_types USING (reading_type)
    WINDOW w AS (PARTITION BY sensor_id ORDER BY time ROWS 13 PRECEDING)
)
SELECT sensor_id, time, 'one_side' AS rule, value FROM recent
WHERE 9 IN (len([i FOR i IN range(1, 10) IF v[i] > b[i]]), len([i FOR i IN range(1, 10) IF v[i] < b[i]]))
UNION ALL
SELECT sensor_id, time, 'trend', value FROM recent
WHERE 5 IN (len([i FOR i IN range(1, 6) IF v[i] > v[i + 1]]), len([i FOR i IN range(1, 6) IF v[i] < v[i + 1]]))
UNION ALL
SELECT sensor_id, time, 'alternating', value FROM recent
WHERE len([i FOR i IN range(1, 13) IF sign(v[i] - v[i + 1]) * sign(v[i + 1] - v[i + 2]) < 0]) = 12
