WITH final_prices AS (
    SELECT * FROM market_prices
    WHERE isfinite(price)
      AND time < TIMESTAMPTZ '2024-03-15 00:00:00+00' AND published_at <= TIMESTAMPTZ '2024-03-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY node, time ORDER BY published_at DESC, price DESC) = 1
), node_hours AS (
    SELECT node, date_trunc('hour', time) AS hour, avg(price) AS price FROM final_prices GROUP BY ALL
), points AS (
    SELECT node, hour, price AS y, date_diff('hour', TIMESTAMPTZ '2024-03-15 00:00:00+00', hour) AS x FROM node_hours
), lines AS (
    SELECT node, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY node
    HAVING count(*) >= 2
), residuals AS (
    SELECT node, strftime(hour, '%a %H') AS hour_of_week, avg(y - intercept - slope * x) AS residual
    FROM points JOIN lines USING (node)
    GROUP BY ALL
), ahead AS (
    SELECT node, TIMESTAMPTZ '2024-03-15 00:00:00+00' + to_hours(x) AS hour, intercept + slope * x AS trend,
           strftime(hour, '%a %H') AS hour_of_week
    FROM (SELECT *, unnest(range(24)) AS x FROM lines)
)
SELECT node, hour, trend AS trend_price, trend + coalesce(residual, 0) AS forecast_price
FROM ahead LEFT JOIN residuals USING (node, hour_of_week)
