WITH region_hours AS (
    SELECT region, date_trunc('hour', time) AS hour, avg(demand_mw) AS demand_mw
    FROM power_demand
    WHERE isfinite(demand_mw)
    GROUP BY ALL
), in_service AS (
    SELECT region, hour, capacity_mw, cost_per_mwh,
           sum(capacity_mw) OVER (PARTITION BY region, hour ORDER BY cost_per_mwh, station_id) - capacity_mw
               AS cheaper_mw
    FROM region_hours JOIN grid_stations s USING (region)
    WHERE isfinite(cost_per_mwh) AND isfinite(capacity_mw) AND capacity_mw > 0
      AND NOT EXISTS (SELECT 1 FROM outages o
                      WHERE o.station_id = s.station_id
                        AND start_time <= hour AND (end_time IS NULL OR end_time > hour))
)
SELECT region, hour, demand_mw, coalesce(sum(capacity_mw), 0) AS available_mw,
       greatest(least(available_mw, demand_mw), 0) AS served_mw,
       coalesce(sum(cost_per_mwh * greatest(least(capacity_mw, demand_mw - cheaper_mw), 0)), 0) AS dispatch_cost
FROM region_hours LEFT JOIN in_service USING (region, hour)
GROUP BY region, hour, demand_mw
