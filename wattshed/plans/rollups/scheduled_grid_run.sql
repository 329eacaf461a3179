WITH stored AS (
    SELECT date_trunc('hour', time) AS hour, sensor_id AS station_id, reading_type,
           avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS reading_count
    FROM sensor_readings
    WHERE received_at <= TIMESTAMPTZ '2024-03-14 22:00:00+00'
    GROUP BY ALL
), fresh AS (
    SELECT date_trunc('hour', time) AS hour, sensor_id AS station_id, reading_type,
           avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS reading_count
    FROM sensor_readings
    WHERE time > TIMESTAMPTZ '2024-03-14 21:45:00+00'
    GROUP BY ALL
), merged AS (
    SELECT * FROM fresh
    UNION ALL
    SELECT * FROM stored ANTI JOIN fresh USING (hour, station_id, reading_type)
), recent AS (
    SELECT * FROM sensor_readings WHERE time > TIMESTAMPTZ '2024-03-14 22:45:00+00'
), observed AS (
    SELECT DISTINCT timestamp, unnest(regions).name AS name FROM weather_docs
)
SELECT 'weather_rows' AS item, count(name) AS value FROM observed
UNION ALL SELECT 'check_0', count(*) FROM recent
UNION ALL SELECT 'check_1', count(*) FROM recent WHERE quality_flag > 0
UNION ALL SELECT 'rows_inserted', count(*) FROM fresh ANTI JOIN stored USING (hour, station_id, reading_type)
UNION ALL SELECT 'rows_replaced', count(*) FROM fresh SEMI JOIN stored USING (hour, station_id, reading_type)
UNION ALL SELECT 'table_rows', count(*) FROM merged
UNION ALL SELECT 'table_readings', coalesce(sum(reading_count), 0)::BIGINT FROM merged
