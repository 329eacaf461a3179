WITH versions AS (
    SELECT *, (station_name, station_type, latitude, longitude, capacity_mw, region, cost_per_mwh) AS details
    FROM (SELECT * FROM grid_stations UNION ALL BY NAME SELECT * FROM station_updates)
    WHERE length(station_id) <= 50 AND updated_at IS NOT NULL AND coalesce(length(station_type), 0) <= 50
      AND coalesce(length(region), 0) <= 100 AND coalesce(length(station_name), 0) <= 200
    QUALIFY row_number() OVER (PARTITION BY station_id, updated_at ORDER BY update_id DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM versions
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY station_id ORDER BY updated_at)
)
SELECT station_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY station_id ORDER BY updated_at) AS valid_to,
       station_name, station_type, latitude, longitude, capacity_mw, region, cost_per_mwh
FROM changes
