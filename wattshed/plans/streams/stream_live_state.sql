SELECT sensor_id, time AS last_time, value AS last_value, quality_flag AS last_flag,
       count(*) OVER sensor AS reading_count,
       max(time) FILTER (quality_flag > 0) OVER sensor AS last_flagged_time
FROM sensor_readings
WINDOW sensor AS (PARTITION BY sensor_id)
QUALIFY row_number() OVER (sensor ORDER BY time DESC, received_at DESC, value NULLS LAST, quality_flag NULLS LAST) = 1
