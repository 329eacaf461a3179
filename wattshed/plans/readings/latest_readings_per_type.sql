SELECT reading_type,
       row_number() OVER (PARTITION BY reading_type ORDER BY time DESC, sensor_id, value NULLS LAST)::INT AS position,
       time, sensor_id, value
FROM sensor_readings
QUALIFY position <= 100
