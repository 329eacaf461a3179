SELECT time, station_id, generation_mw, capacity_factor,
       CASE WHEN NOT isfinite(capacity_factor) THEN NULL
            WHEN station_type = 'hydro' THEN capacity_factor NOT BETWEEN 0.70 AND 0.95
            WHEN station_type = 'wind' THEN capacity_factor NOT BETWEEN 0.20 AND 0.45 END AS factor_out_of_band,
       TRY_CAST(generation_mw::VARCHAR AS DECIMAL(36, 18))
           > 1.2 * TRY_CAST(capacity_mw::VARCHAR AS DECIMAL(36, 18)) AS over_capacity
FROM power_generation LEFT JOIN grid_stations USING (station_id)
