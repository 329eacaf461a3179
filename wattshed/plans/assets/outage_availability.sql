WITH clipped AS (
    SELECT DISTINCT station_id, greatest(start_time, TIMESTAMPTZ '2024-02-02 00:00:00+00') AS since,
           least(end_time, TIMESTAMPTZ '2024-03-15 00:00:00+00') AS until
    FROM outages
    WHERE since < until
), linked AS (
    SELECT *, since <= max(until) OVER (
        PARTITION BY station_id ORDER BY since, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS continues
    FROM clipped
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY station_id ORDER BY since, until) AS spell
    FROM linked
), spells AS (
    SELECT station_id, (epoch_us(max(until)) - epoch_us(min(since))) / 1e6 AS seconds
    FROM numbered
    GROUP BY station_id, spell
)
SELECT station_id, count(seconds) AS spell_count, coalesce(sum(seconds), 0) AS down_seconds,
       coalesce(max(seconds), 0) AS longest_spell_seconds, 1 - down_seconds / (42 * 86400) AS availability
FROM grid_stations LEFT JOIN spells USING (station_id)
GROUP BY station_id
