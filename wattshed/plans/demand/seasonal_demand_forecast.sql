WITH region_hours AS (
    SELECT region, date_trunc('hour', time) AS hour, avg(demand_mw) AS demand_mw
    FROM power_demand
    WHERE isfinite(demand_mw) AND time < TIMESTAMPTZ '2024-03-15 00:00:00+00'
    GROUP BY ALL
), points AS (
    SELECT region, hour, demand_mw AS y, date_diff('hour', TIMESTAMPTZ '2024-03-15 00:00:00+00', hour) AS x
    FROM region_hours
), lines AS (
    SELECT region, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY region
    HAVING count(*) >= 2
), residuals AS (
    SELECT region, strftime(hour, '%a %H') AS hour_of_week, avg(y - intercept - slope * x) AS residual
    FROM points JOIN lines USING (region)
    GROUP BY ALL
), ahead AS (
    SELECT region, TIMESTAMPTZ '2024-03-15 00:00:00+00' + to_hours(x) AS hour, intercept + slope * x AS trend,
           strftime(hour, '%a %H') AS hour_of_week
    FROM (SELECT *, unnest(range(168)) AS x FROM lines)
)
SELECT region, hour, trend AS trend_mw, trend + coalesce(residual, 0) AS forecast_mw
FROM ahead LEFT JOIN residuals USING (region, hour_of_week)
