SELECT * EXCLUDE (received_at)
FROM sensor_readings
WHERE time >= TIMESTAMPTZ '2024-03-05 06:30:00+00' AND time < TIMESTAMPTZ '2024-03-09 18:00:00+00'
