WITH region_hours AS (
    SELECT region, date_trunc('hour', time) AS hour, avg(demand_mw) AS demand_mw
    FROM power_demand
    WHERE isfinite(demand_mw)
    GROUP BY ALL
), peaks AS (
    SELECT hour::DATE AS day, hour AS peak_hour, sum(demand_mw) AS system_peak_mw
    FROM region_hours
    GROUP BY hour
    QUALIFY row_number() OVER (PARTITION BY hour::DATE ORDER BY round(sum(demand_mw), 3) DESC, hour) = 1
)
SELECT day, region, peak_hour, system_peak_mw, max(demand_mw) FILTER (hour = peak_hour) AS coincident_mw,
       coincident_mw / nullif(system_peak_mw, 0) AS share, max(demand_mw) AS own_peak_mw
FROM region_hours JOIN peaks ON hour::DATE = day
GROUP BY day, region, peak_hour, system_peak_mw
