WITH entries AS (
    SELECT doc_id, timestamp, generate_subscripts(regions, 1) AS place, unnest(regions, recursive := true)
    FROM weather_docs
), observed AS (
    SELECT timestamp AS time, name AS region, temp_c, wind_kph
    FROM entries
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY timestamp, name ORDER BY doc_id DESC, place DESC) = 1
)
SELECT * FROM observed
