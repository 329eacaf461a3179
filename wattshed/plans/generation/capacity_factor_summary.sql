WITH means AS (
    SELECT station_id, count(*) FILTER (isfinite(capacity_factor)) AS sample_count,
           avg(capacity_factor) FILTER (isfinite(capacity_factor)) AS mean_factor
    FROM power_generation
    GROUP BY station_id
)
SELECT station_id, station_type, sample_count, mean_factor,
       CASE station_type WHEN 'hydro' THEN mean_factor > 0.65 WHEN 'wind' THEN mean_factor < 0.5 END AS as_expected
FROM means LEFT JOIN grid_stations USING (station_id)
