WITH RECURSIVE placed AS (
    SELECT station_id, radians(latitude) AS north, radians(longitude) AS east
    FROM grid_stations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), forced AS (
    SELECT * FROM outages LEFT JOIN placed USING (station_id) WHERE kind = 'forced'
), links AS (
    SELECT a.outage_id AS near, b.outage_id AS far
    FROM forced a JOIN forced b
      ON b.start_time BETWEEN a.start_time - INTERVAL 30 MINUTE AND a.start_time + INTERVAL 30 MINUTE
    WHERE a.station_id = b.station_id
       OR a.north IS NOT NULL AND b.north IS NOT NULL
          AND 2 * 6371000 * asin(sqrt(least(1, sin((b.north - a.north) / 2) ** 2
              + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))) <= 20000
), reached(outage_id, other) AS (
    SELECT outage_id, outage_id FROM forced
    UNION
    SELECT outage_id, far FROM reached JOIN links ON near = other
)
SELECT r.outage_id, min(other) AS incident_id, count(*) AS outage_count,
       count(DISTINCT station_id) AS station_count, min(start_time) AS incident_start
FROM reached r JOIN forced f ON f.outage_id = other
GROUP BY r.outage_id
