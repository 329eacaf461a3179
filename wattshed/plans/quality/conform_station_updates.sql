SELECT update_id, station_id, station_name, station_type, latitude, longitude, capacity_mw, region,
       TIMESTAMPTZ '2024-03-14 23:45:00+00' AS created_at, updated_at,
       if(length(region) > 100, ['region_too_long'], [])
       || if(station_id IS NULL, ['station_id_null'], [])
       || if(length(station_id) > 50, ['station_id_too_long'], [])
       || if(length(station_name) > 200, ['station_name_too_long'], [])
       || if(length(station_type) > 50, ['station_type_too_long'], []) AS violations
FROM station_updates
