WITH placed AS (
    SELECT station_id, radians(latitude) AS north, radians(longitude) AS east
    FROM grid_stations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
           round(2 * 6371000 * asin(sqrt(least(1, sin((b.north - a.north) / 2) ** 2
                 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))))::BIGINT AS distance_m
    FROM placed a JOIN placed b ON b.north BETWEEN a.north - 0.01 AND a.north + 0.01 AND a.station_id <> b.station_id
)
SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id)::INT AS position,
       neighbour_id, distance_m
FROM pairs
WHERE distance_m <= 50000
QUALIFY position <= 3
