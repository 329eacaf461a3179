WITH fits AS (
    SELECT region, count(*) AS sample_count,
           count(DISTINCT temperature_c) > 1 AS has_line, count(DISTINCT demand_mw) > 1 AS varies,
           regr_slope(demand_mw, temperature_c) AS slope, regr_intercept(demand_mw, temperature_c) AS intercept,
           corr(demand_mw, temperature_c) AS r
    FROM power_demand
    WHERE isfinite(demand_mw) AND isfinite(temperature_c)
    GROUP BY region
)
SELECT region, sample_count, CASE WHEN has_line THEN slope END AS mw_per_degree,
       CASE WHEN has_line THEN intercept END AS mw_at_zero,
       CASE WHEN has_line AND varies THEN r * r END AS r_squared
FROM fits
