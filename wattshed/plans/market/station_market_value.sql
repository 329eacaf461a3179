WITH station_hours AS (
    SELECT station_id, date_trunc('hour', time) AS hour, avg(generation_mw) AS mw
    FROM power_generation
    WHERE isfinite(generation_mw)
    GROUP BY ALL
), final_prices AS (
    SELECT * FROM market_prices
    WHERE isfinite(price) AND region IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region, node, time ORDER BY published_at DESC, price DESC) = 1
), region_prices AS (
    SELECT region, date_trunc('hour', time) AS hour, avg(price) AS price FROM final_prices GROUP BY ALL
)
SELECT station_id, hour::DATE AS day, sum(mw) AS energy_mwh, count(price) AS priced_hours, sum(mw * price) AS revenue,
       CASE WHEN isfinite(cost_per_mwh) THEN sum(mw) * cost_per_mwh END AS running_cost
FROM station_hours JOIN grid_stations USING (station_id) LEFT JOIN region_prices USING (region, hour)
GROUP BY station_id, day, cost_per_mwh
