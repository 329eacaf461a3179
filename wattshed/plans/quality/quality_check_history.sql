SELECT run_time, count(time) AS recent_count, count(*) FILTER (quality_flag > 0) AS anomaly_count
FROM generate_series(TIMESTAMPTZ '2024-03-01 00:15:00+00', TIMESTAMPTZ '2024-03-15 00:00:00+00',
                     INTERVAL 15 MINUTE) runs(run_time)
LEFT JOIN sensor_readings ON received_at <= run_time AND time > run_time - INTERVAL 1 HOUR
GROUP BY run_time
