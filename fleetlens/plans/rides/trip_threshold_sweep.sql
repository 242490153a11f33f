WITH regrouped AS (
    SELECT
        *,
        count(*) FILTER (prev_lat IS NULL OR step_m <= jitter_m)
            OVER (PARTITION BY jitter_m, vehicle_id ORDER BY seq) AS regrouped_as
    FROM (SELECT *, unnest([10, 15, 25]) AS jitter_m FROM position_steps)
),
candidates AS (
    SELECT
        jitter_m,
        first(lat ORDER BY seq) FILTER (lat IS NOT NULL) AS lat1,
        first(lon ORDER BY seq) FILTER (lon IS NOT NULL) AS lon1,
        last(lat ORDER BY seq) FILTER (lat IS NOT NULL) AS lat2,
        last(lon ORDER BY seq) FILTER (lon IS NOT NULL) AS lon2,
        datediff('minute', min(measured_at), max(measured_at)) AS minutes,
        12742000 * asin(sqrt(
            sin(radians(lat2 - lat1) / 2) ** 2
            + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) ** 2
        )) AS metres
    FROM regrouped
    WHERE NOT (is_disabled OR is_reserved)
    GROUP BY jitter_m, vehicle_id, regrouped_as
),
limits AS (
    SELECT *, unnest([1, 3])::BIGINT AS min_speed_kmh
    FROM (
        SELECT *, unnest([50, 100])::BIGINT AS min_trip_m
        FROM (SELECT unnest([10, 15, 25])::BIGINT AS jitter_m)
    )
)
SELECT
    limits.*,
    count(metres) AS trips,
    coalesce(sum(minutes), 0)::BIGINT AS total_duration_min,
    coalesce(sum(metres), 0) AS total_distance_m
FROM limits
LEFT JOIN candidates
    ON candidates.jitter_m = limits.jitter_m
    AND metres > min_trip_m AND minutes > 0 AND 0.06 * metres >= min_speed_kmh * minutes
GROUP BY ALL
