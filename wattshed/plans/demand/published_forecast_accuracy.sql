SELECT region, time::DATE AS day, count(*) AS sample_count,
       avg(demand_mw) AS mean_demand_mw, avg(forecast_demand_mw) AS mean_forecast_mw,
       avg(abs(forecast_demand_mw - demand_mw)) AS mae_mw,
       sqrt(avg((forecast_demand_mw - demand_mw) ** 2)) AS rmse_mw,
       100 * avg(abs(forecast_demand_mw - demand_mw) / abs(demand_mw)) FILTER (demand_mw <> 0) AS mape_percent
FROM power_demand
WHERE isfinite(demand_mw) AND isfinite(forecast_demand_mw)
GROUP BY ALL
