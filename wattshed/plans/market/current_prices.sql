SELECT node, time, price, published_at
FROM market_prices
WHERE isfinite(price) AND greatest(time, published_at) <= TIMESTAMPTZ '2024-03-14 23:45:00+00'
QUALIFY row_number() OVER (PARTITION BY node ORDER BY time DESC, published_at DESC, price DESC) = 1
