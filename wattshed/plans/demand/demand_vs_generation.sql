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
), needed AS (
    SELECT hour, sum(demand_mw) AS demand_mw, count(*) AS regions FROM region_hours GROUP BY hour
), supplied AS (
    SELECT hour, sum(mw) AS generation_mw, count(*) AS stations FROM station_hours GROUP BY hour
)
SELECT hour, demand_mw, generation_mw, generation_mw - demand_mw AS surplus_mw,
       coalesce(regions, 0) AS region_count, coalesce(stations, 0) AS station_count
FROM needed FULL JOIN supplied USING (hour)
