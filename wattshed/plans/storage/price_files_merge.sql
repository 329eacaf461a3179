WITH lines AS (
    SELECT unnest(regexp_split_to_array(content, '\r?\n')) AS line FROM feed_files WHERE feed = 'prices'
), fields AS (
    SELECT [trim(field, '"') FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS f FROM lines
), records AS (
    SELECT TRY_CAST(f[1] AS TIMESTAMPTZ) AS time,
           f[2] AS node,
           f[3] AS region,
           TRY_CAST(f[4] AS DOUBLE) AS price,
           TRY_CAST(f[5] AS TIMESTAMPTZ) AS published_at
    FROM fields
    WHERE len(f) = 5 AND NOT list_contains(f, '')
      AND time IS NOT NULL
      AND regexp_full_match(f[1], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
      AND isfinite(price)
      AND published_at IS NOT NULL
      AND regexp_full_match(f[5], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
), candidates AS (
    SELECT *, 'file' AS source FROM records
    UNION ALL
    SELECT *, 'table' FROM market_prices WHERE isfinite(price)
)
SELECT node, time, region, price, published_at, source
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY node, time ORDER BY published_at DESC, source, price DESC, region NULLS LAST
) = 1
