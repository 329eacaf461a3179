WITH station_hours AS (
    SELECT station_id, date_trunc('hour', time) AS hour,
           avg(generation_mw) FILTER (isfinite(generation_mw)) AS mwh,
           sum(emissions_tons) FILTER (isfinite(emissions_tons)) AS tons,
           count(*) FILTER (isfinite(emissions_tons) IS NOT TRUE) AS unreported
    FROM (SELECT DISTINCT * FROM power_generation)
    GROUP BY ALL
), days AS (
    SELECT coalesce(region, 'unknown') AS region, hour::DATE AS day, coalesce(sum(mwh), 0) AS energy_mwh,
           coalesce(sum(mwh) FILTER (lower(station_type) IN ('hydro', 'wind', 'solar')), 0) AS clean_mwh,
           coalesce(sum(tons), 0) AS emissions_tons, sum(unreported)::BIGINT AS unreported_count
    FROM station_hours LEFT JOIN grid_stations USING (station_id)
    GROUP BY ALL
)
SELECT region, day, energy_mwh, clean_mwh, CASE WHEN energy_mwh > 0 THEN clean_mwh / energy_mwh END AS clean_share,
       emissions_tons, sum(emissions_tons) OVER (PARTITION BY region ORDER BY day) AS cumulative_tons,
       unreported_count
FROM days
