WITH states AS (
    SELECT sensor_id, time, min(value) AS state
    FROM sensor_readings
    WHERE reading_type = 'breaker_state' AND value IN (0, 1) AND received_at < time + INTERVAL 2 HOUR
    GROUP BY ALL
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sensor_id ORDER BY time)
)
SELECT sensor_id, time, if(state = 0, 'opened', 'closed') AS change,
       lag(time) OVER (PARTITION BY sensor_id ORDER BY time) AS previous_since
FROM starts
QUALIFY previous_since IS NOT NULL
