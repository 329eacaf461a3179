WITH definitions(table_name, column_names) AS (
    VALUES ('raw.sensor_readings', 'time,sensor_id,location,reading_type,value,unit,quality_flag'),
           ('raw.grid_stations',
            'station_id,station_name,station_type,latitude,longitude,capacity_mw,region,created_at,updated_at'),
           ('raw.power_generation', 'time,station_id,generation_mw,capacity_factor,fuel_type,emissions_tons'),
           ('raw.power_demand', 'time,region,demand_mw,temperature_c,forecast_demand_mw'),
           ('staging.hourly_aggregates', 'hour,station_id,reading_type,avg_value,min_value,max_value,reading_count')
), offered(table_name, time, rejected) AS (
    SELECT 'raw.sensor_readings', time,
           (length(sensor_id) > 50 OR length(location) > 100 OR length(reading_type) > 50 OR length(unit) > 20) IS TRUE
    FROM sensor_readings
    UNION ALL
    SELECT 'raw.grid_stations', NULL,
           (length(station_id) > 50 OR length(station_name) > 200 OR length(station_type) > 50
            OR length(region) > 100) IS TRUE
    FROM grid_stations
    UNION ALL
    SELECT 'raw.power_generation', time, (length(station_id) > 50 OR length(fuel_type) > 50) IS TRUE
    FROM power_generation
    UNION ALL
    SELECT 'raw.power_demand', time, length(region) > 100 FROM power_demand
)
SELECT table_name, column_names,
       count(*) FILTER (NOT rejected) AS row_count, count(*) FILTER (rejected) AS rejected_count,
       min(time) FILTER (NOT rejected) AS first_time, max(time) FILTER (NOT rejected) AS last_time
FROM definitions LEFT JOIN offered USING (table_name)
GROUP BY ALL
