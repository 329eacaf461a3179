WITH entries AS (
    SELECT doc_id, timestamp, generate_subscripts(regions, 1) AS place, unnest(regions, recursive := true)
    FROM weather_docs
), observed AS (
    SELECT timestamp AS time, name AS region, temp_c, wind_kph
    FROM entries
    WHERE name IS NOT NULL AND isfinite(wind_kph)
    QUALIFY row_number() OVER (PARTITION BY timestamp, name ORDER BY doc_id DESC, place DESC) = 1
), samples AS (
    SELECT station_id, region, time, capacity_factor
    FROM power_generation JOIN grid_stations USING (station_id)
    WHERE station_type = 'wind' AND isfinite(capacity_factor)
), matched AS (
    SELECT station_id, capacity_factor, (floor(wind_kph / 5) * 5)::BIGINT AS wind_from_kph
    FROM samples s ASOF JOIN observed o ON s.region = o.region AND s.time >= o.time
    WHERE s.time <= o.time + INTERVAL 3 HOUR
)
SELECT station_id, wind_from_kph, count(*) AS sample_count, avg(capacity_factor) AS mean_factor,
       max(capacity_factor) AS max_factor,
       sum(sum(capacity_factor)) OVER fleet / sum(count(*)) OVER fleet AS fleet_factor
FROM matched
GROUP BY station_id, wind_from_kph
WINDOW fleet AS (PARTITION BY wind_from_kph)
