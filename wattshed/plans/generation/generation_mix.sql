WITH station_hours AS (
    SELECT station_id, date_trunc('hour', time) AS hour, avg(generation_mw) AS mw,
           coalesce(min(lower(fuel_type)), 'unknown') AS fuel_type
    FROM power_generation
    WHERE isfinite(generation_mw)
    GROUP BY station_id, hour
)
SELECT hour, fuel_type, count(*) AS station_count, sum(mw) AS generation_mw,
       sum(mw) / nullif(sum(sum(mw)) OVER (PARTITION BY hour), 0) AS share
FROM station_hours
GROUP BY hour, fuel_type
