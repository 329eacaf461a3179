WITH heard AS (
    SELECT sensor_id, received_at AS last_heard_at,
           lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS resumed_at
    FROM sensor_readings
)
SELECT *
FROM heard
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM sensor_readings)) > last_heard_at + INTERVAL 2 HOUR
