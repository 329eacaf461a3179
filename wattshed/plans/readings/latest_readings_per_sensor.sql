SELECT sensor_id,
       row_number() OVER (PARTITION BY sensor_id ORDER BY time DESC, value NULLS LAST, quality_flag NULLS LAST)::INT
           AS position,
       time, value, quality_flag
FROM sensor_readings
QUALIFY position <= 3
