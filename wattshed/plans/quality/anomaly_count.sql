SELECT count(*) FILTER (quality_flag > 0) AS anomaly_count
FROM sensor_readings
WHERE time > TIMESTAMPTZ '2024-03-14 22:45:00+00'
