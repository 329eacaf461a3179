SELECT region, hour(time AT TIME ZONE 'America/Chicago')::INT AS local_hour, count(*) AS sample_count,
       avg(demand_mw) AS mean_mw, max(demand_mw) AS peak_mw,
       avg(demand_mw) / nullif(max(demand_mw), 0) AS load_factor
FROM power_demand
WHERE isfinite(demand_mw)
GROUP BY ALL
