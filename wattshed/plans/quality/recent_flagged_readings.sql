SELECT * EXCLUDE (received_at)
FROM sensor_readings
WHERE quality_flag > 0
  AND time > TIMESTAMPTZ '2024-03-13 23:45:00+00' AND time <= TIMESTAMPTZ '2024-03-14 23:45:00+00'
