-- The stations within 200 m of each position, numbered from the nearest.
SELECT
    lat,
    lon,
    station_id,
    12742000 * asin(sqrt(
        sin(radians(latitude - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ** 2
    )) AS dist_m,
    row_number() OVER (PARTITION BY lat, lon ORDER BY dist_m, station_id) AS nearness
FROM known_positions
JOIN current_stations ON lat BETWEEN latitude - 0.002 AND latitude + 0.002
WHERE dist_m < 200
