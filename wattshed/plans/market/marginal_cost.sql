WITH region_hours AS (
    SELECT region, date_trunc('hour', time) AS hour, avg(demand_mw) AS demand_mw
    FROM power_demand
    WHERE isfinite(demand_mw)
    GROUP BY ALL
), system_hours AS (
    SELECT hour, sum(demand_mw) AS demand_mw FROM region_hours GROUP BY hour
), merit AS (
    SELECT station_id, cost_per_mwh, sum(capacity_mw) OVER (ORDER BY cost_per_mwh, station_id) AS total_mw
    FROM grid_stations
    WHERE isfinite(cost_per_mwh) AND isfinite(capacity_mw) AND capacity_mw > 0
), marginal AS (
    SELECT hour, demand_mw, station_id AS marginal_station_id, cost_per_mwh AS marginal_cost
    FROM system_hours LEFT JOIN merit ON total_mw >= demand_mw - 0.001
    QUALIFY row_number() OVER (PARTITION BY hour ORDER BY cost_per_mwh, station_id) = 1
)
SELECT * FROM marginal
