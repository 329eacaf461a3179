WITH lines AS (
    SELECT unnest(regexp_split_to_array(content, '\r?\n')) AS line FROM feed_files WHERE feed = 'interchange'
), fields AS (
    SELECT [trim(field, '"') FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS f FROM lines
), records AS (
    SELECT f[1] AS schedule_id,
           TRY_CAST(f[2] AS BIGINT) AS revision,
           f[3] AS from_region,
           f[4] AS to_region,
           TRY_CAST(f[5] AS TIMESTAMPTZ) AS start_time,
           TRY_CAST(f[6] AS TIMESTAMPTZ) AS end_time,
           TRY_CAST(f[7] AS DOUBLE) AS mw
    FROM fields
    WHERE len(f) = 7 AND NOT list_contains(f, '')
      AND revision IS NOT NULL AND regexp_full_match(f[2], '[+-]?\d+')
      AND start_time IS NOT NULL
      AND regexp_full_match(f[5], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
      AND end_time IS NOT NULL
      AND regexp_full_match(f[6], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
      AND isfinite(mw)
), schedules AS (
    SELECT *
    FROM records
    QUALIFY row_number() OVER (
        PARTITION BY schedule_id
        ORDER BY revision DESC, mw DESC, start_time DESC, end_time DESC, from_region DESC, to_region DESC
    ) = 1
), hours AS (
    SELECT *, unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour
    FROM schedules
    WHERE end_time > start_time
), flows AS (
    SELECT *,
           mw * (epoch_us(least(end_time, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(start_time, hour))) / 3.6e9
               AS mwh
    FROM hours
), sides AS (
    SELECT to_region AS region, hour, mwh AS imported, 0 AS exported FROM flows
    UNION ALL
    SELECT from_region, hour, 0, mwh FROM flows
)
SELECT region, hour, sum(imported) AS imported_mwh, sum(exported) AS exported_mwh FROM sides GROUP BY ALL
