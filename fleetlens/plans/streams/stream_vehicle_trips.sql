WITH track AS (
    SELECT
        *,
        row_number() OVER in_turn AS seq,
        lag(lat) OVER in_turn AS from_lat,
        lag(lon) OVER in_turn AS from_lon
    FROM (
        SELECT DISTINCT bike_id, last_reported, lat, lon, is_disabled, is_reserved
        FROM vehicle_reports
        WHERE bike_id IS NOT NULL AND abs(epoch(fetched_at) - last_reported) <= 600
    )
    WINDOW in_turn AS (
        PARTITION BY bike_id ORDER BY last_reported, lat, lon, is_disabled, is_reserved
    )
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (from_lat IS NULL OR 15 >= 12742000 * asin(sqrt(
            sin(radians(lat - from_lat) / 2) ** 2
            + cos(radians(from_lat)) * cos(radians(lat)) * sin(radians(lon - from_lon) / 2) ** 2
        ))) OVER (PARTITION BY bike_id ORDER BY seq) AS stops
    FROM track
)
SELECT
    bike_id AS vehicle_id,
    first(lat ORDER BY seq) FILTER (lat IS NOT NULL) AS start_lat,
    first(lon ORDER BY seq) FILTER (lon IS NOT NULL) AS start_lon,
    last(lat ORDER BY seq) FILTER (lat IS NOT NULL) AS end_lat,
    last(lon ORDER BY seq) FILTER (lon IS NOT NULL) AS end_lon,
    to_timestamp(min(last_reported)) AS departed_at,
    to_timestamp(max(last_reported)) AS arrived_at,
    max(last_reported) // 60 - min(last_reported) // 60 AS duration_min,
    12742000 * asin(sqrt(
        sin(radians(end_lat - start_lat) / 2) ** 2
        + cos(radians(start_lat)) * cos(radians(end_lat))
        * sin(radians(end_lon - start_lon) / 2) ** 2
    )) AS distance_m
FROM numbered
WHERE NOT (is_disabled OR is_reserved)
GROUP BY bike_id, stops
HAVING distance_m > 50 AND duration_min > 0 AND 0.06 * distance_m >= duration_min
