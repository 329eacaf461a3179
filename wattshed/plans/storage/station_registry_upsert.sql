WITH winners AS (
    SELECT *
    FROM station_updates
    WHERE length(station_id) <= 50
      AND (length(station_type) > 50 OR length(region) > 100 OR length(station_name) > 200) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
), applied AS (
    SELECT w.station_id, w.station_name, w.station_type, w.latitude, w.longitude, w.capacity_mw, w.region,
           if(s.station_id IS NULL, TIMESTAMPTZ '2024-03-14 23:45:00+00', s.created_at) AS created_at,
           w.updated_at, w.cost_per_mwh, if(s.station_id IS NULL, 'inserted', 'updated') AS action
    FROM winners w LEFT JOIN grid_stations s ON w.station_id = s.station_id
    WHERE coalesce(w.updated_at, '-infinity') >= coalesce(s.updated_at, '-infinity')
)
SELECT * FROM applied
UNION ALL
SELECT *, 'kept' FROM grid_stations ANTI JOIN applied USING (station_id)
