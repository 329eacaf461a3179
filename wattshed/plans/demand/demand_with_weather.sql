WITH entries AS (
    SELECT doc_id, timestamp, generate_subscripts(regions, 1) AS place, unnest(regions, recursive := true)
    FROM weather_docs
), observed AS (
    SELECT timestamp AS time, name AS region, temp_c, wind_kph
    FROM entries
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY timestamp, name ORDER BY doc_id DESC, place DESC) = 1
), matched AS (
    SELECT d.time, d.region, demand_mw, CASE WHEN d.time <= o.time + INTERVAL 3 HOUR THEN o END AS weather
    FROM power_demand d ASOF LEFT JOIN observed o ON d.region = o.region AND d.time >= o.time
)
SELECT time, region, demand_mw, weather.time AS weather_time, weather.temp_c, weather.wind_kph FROM matched
