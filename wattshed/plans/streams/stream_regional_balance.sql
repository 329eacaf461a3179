WITH region_hours AS (
    SELECT region, date_trunc('hour', time) AS hour, avg(demand_mw) AS demand_mw
    FROM power_demand
    WHERE isfinite(demand_mw)
    GROUP BY ALL
), station_hours AS (
    SELECT station_id, date_trunc('hour', time) AS hour, avg(generation_mw) AS mw
    FROM power_generation
    WHERE isfinite(generation_mw)
    GROUP BY ALL
), supply AS (
    SELECT region, hour, sum(mw) AS generation_mw
    FROM station_hours JOIN grid_stations USING (station_id)
    WHERE region IS NOT NULL
    GROUP BY ALL
)
SELECT *, generation_mw - demand_mw AS surplus_mw FROM region_hours FULL JOIN supply USING (region, hour)
