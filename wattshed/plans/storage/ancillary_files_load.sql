WITH lines AS (
    SELECT unnest(regexp_split_to_array(content, '\r?\n')) AS line FROM feed_files WHERE feed = 'ancillary'
), fields AS (
    SELECT [trim(field, '"') FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS f FROM lines
), records AS (
    SELECT TRY_CAST(f[1] AS TIMESTAMPTZ) AS time,
           f[2] AS region,
           f[3] AS product,
           TRY_CAST(f[4] AS DOUBLE) AS mw,
           TRY_CAST(f[5] AS DOUBLE) AS price
    FROM fields
    WHERE len(f) = 5 AND NOT list_contains(f, '')
      AND time IS NOT NULL
      AND regexp_full_match(f[1], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
      AND isfinite(mw)
      AND isfinite(price)
)
SELECT time::DATE AS day, region, product, count(*) AS award_count, sum(mw) AS cleared_mw,
       sum(mw * price) AS cost, sum(mw * price) / nullif(sum(mw), 0) AS mean_price
FROM (SELECT DISTINCT * FROM records)
GROUP BY ALL
