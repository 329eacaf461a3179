WITH flagged AS (
    SELECT *, CASE WHEN contains(sensor_id, '-') THEN regexp_replace(sensor_id, '-[^-]*$', '') END AS station_id
    FROM sensor_readings
    WHERE quality_flag > 0
), located AS (
    SELECT flagged.*, region FROM flagged LEFT JOIN grid_stations USING (station_id)
)
SELECT subscriber, sensor_id, time, min(subscription_id) AS subscription_id
FROM located r JOIN alert_subscriptions s
  ON (s.station_id IS NULL OR s.station_id = r.station_id)
 AND (s.region IS NULL OR s.region = r.region)
 AND (s.reading_type IS NULL OR s.reading_type = r.reading_type)
 AND time >= active_from AND (active_to IS NULL OR time < active_to)
GROUP BY ALL
