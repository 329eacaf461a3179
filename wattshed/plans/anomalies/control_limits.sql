WITH kept AS (
    SELECT * FROM sensor_readings
    WHERE isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, time ORDER BY quality_flag NULLS LAST, value) = 1
), limits AS (
    SELECT sensor_id, time, value,
           CASE WHEN count(*) OVER history = 20 THEN avg(value) OVER history END AS centre,
           CASE WHEN count(*) OVER history = 20 THEN list_stddev_samp(list(value) OVER history) END AS sigma
    FROM kept
    WINDOW history AS (PARTITION BY sensor_id ORDER BY time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT *, abs(value - centre) > 3 * sigma + 1e-9 AS out_of_control FROM limits
