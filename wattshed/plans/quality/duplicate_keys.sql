WITH keys AS (
    SELECT 'station_updates' AS table_name, station_id AS key_text, NULL::TIMESTAMPTZ AS key_time,
           count(*) AS row_count,
           count(DISTINCT (station_name, station_type, latitude, longitude, capacity_mw, region, updated_at,
                           cost_per_mwh)) AS version_count
    FROM station_updates GROUP BY station_id
    UNION ALL
    SELECT 'sensor_readings', sensor_id, time, count(*),
           count(DISTINCT (location, reading_type, value, unit, quality_flag))
    FROM sensor_readings GROUP BY sensor_id, time
    UNION ALL
    SELECT 'power_generation', station_id, time, count(*),
           count(DISTINCT (generation_mw, capacity_factor, fuel_type, emissions_tons))
    FROM power_generation GROUP BY station_id, time
    UNION ALL
    SELECT 'power_demand', region, time, count(*), count(DISTINCT (demand_mw, temperature_c, forecast_demand_mw))
    FROM power_demand GROUP BY region, time
)
SELECT * FROM keys WHERE row_count > 1 OR key_text IS NULL
