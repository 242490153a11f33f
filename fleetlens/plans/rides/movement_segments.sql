SELECT
    * EXCLUDE (grp, points),
    datediff('minute', departed_at, arrived_at) AS duration_min,
    12742000 * asin(sqrt(
        sin(radians(end_lat - start_lat) / 2) ** 2
        + cos(radians(start_lat)) * cos(radians(end_lat))
        * sin(radians(end_lon - start_lon) / 2) ** 2
    )) AS distance_m,
    grp,
    points,
    CASE
        WHEN distance_m IS NULL THEN 'no_position'
        WHEN distance_m <= 50 THEN 'too_short'
        WHEN duration_min = 0 THEN 'zero_minutes'
        WHEN 0.06 * distance_m < duration_min THEN 'too_slow'
        ELSE 'trip'
    END AS verdict
FROM (
    SELECT
        vehicle_id,
        first(lat ORDER BY seq) FILTER (lat IS NOT NULL) AS start_lat,
        first(lon ORDER BY seq) FILTER (lon IS NOT NULL) AS start_lon,
        last(lat ORDER BY seq) FILTER (lat IS NOT NULL) AS end_lat,
        last(lon ORDER BY seq) FILTER (lon IS NOT NULL) AS end_lon,
        first(measured_at ORDER BY seq) AS departed_at,
        last(measured_at ORDER BY seq) AS arrived_at,
        grp,
        count(*) AS points
    FROM position_steps
    WHERE NOT (is_disabled OR is_reserved)
    GROUP BY ALL
)
WHERE points > 1
