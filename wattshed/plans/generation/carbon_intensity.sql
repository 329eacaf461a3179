WITH station_hours AS (
    SELECT station_id, date_trunc('hour', time) AS hour,
           avg(generation_mw) FILTER (isfinite(generation_mw)) AS mwh,
           sum(emissions_tons) FILTER (isfinite(emissions_tons)) AS tons
    FROM (SELECT DISTINCT * FROM power_generation)
    GROUP BY ALL
)
SELECT hour, sum(mwh) AS energy_mwh, sum(tons) AS emissions_tons,
       CASE WHEN sum(mwh) > 0 THEN sum(tons) / sum(mwh) END AS tons_per_mwh
FROM station_hours
GROUP BY hour
