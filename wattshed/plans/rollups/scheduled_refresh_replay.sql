WITH runs AS (
    SELECT run
    FROM generate_series(TIMESTAMPTZ '2024-03-01 00:00:00+00', TIMESTAMPTZ '2024-03-15 00:00:00+00',
                         INTERVAL 15 MINUTE) t(run)
    WHERE NOT (run >= TIMESTAMPTZ '2024-03-07 06:00:00+00' AND run < TIMESTAMPTZ '2024-03-07 18:00:00+00')
), readings AS (
    SELECT *, date_trunc('hour', time) AS hour FROM sensor_readings
), final_runs AS (
    SELECT hour, max(run) AS run
    FROM (SELECT DISTINCT hour FROM readings) JOIN runs ON hour >= date_trunc('hour', run - INTERVAL 2 HOUR)
    GROUP BY hour
)
SELECT hour, sensor_id AS station_id, reading_type,
       avg(value) FILTER (received_at <= run) AS avg_value,
       min(value) FILTER (received_at <= run) AS min_value,
       max(value) FILTER (received_at <= run) AS max_value,
       count(*) FILTER (received_at <= run) AS reading_count,
       count(*) FILTER (run IS NULL OR received_at > run) AS missed_count
FROM readings LEFT JOIN final_runs USING (hour)
GROUP BY ALL
