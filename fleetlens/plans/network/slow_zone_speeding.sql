WITH positions AS (
    SELECT
        vehicle_id,
        epoch(measured_at) AS at_s,
        max({lat: lat, lon: lon}) AS place,
        bool_or(NOT (is_disabled OR is_reserved)) AS in_service
    FROM local_vehicle_reports
    WHERE vehicle_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(lat + lon)
    GROUP BY ALL
),
moves AS (
    SELECT
        here.place.lat AS lat,
        here.place.lon AS lon,
        if(here.at_s - back.at_s <= 300, here.at_s - back.at_s, NULL) AS span_s,
        if(span_s IS NULL, here.previous, back.place) AS origin
    FROM (
        SELECT *, lag(place) OVER (PARTITION BY vehicle_id ORDER BY at_s) AS previous FROM positions
    ) AS here
    ASOF LEFT JOIN positions AS back
        ON here.vehicle_id = back.vehicle_id AND back.at_s <= here.at_s - 20
    WHERE here.in_service
),
ridden AS (
    SELECT
        lat,
        lon,
        12742000 * asin(least(1, sqrt(abs(
            sin(radians(lat - origin.lat) / 2) ** 2
            + cos(radians(origin.lat)) * cos(radians(lat)) * sin(radians(lon - origin.lon) / 2) ** 2
        )))) AS step_m,
        3.6 * step_m / span_s AS speed_kmh
    FROM moves
    WHERE origin IS NOT NULL AND step_m > 15
)
SELECT
    zone_id,
    zone_name,
    maximum_speed_kph,
    count(*) FILTER (speed_kmh <= 45) AS steps,
    count(*) FILTER (speed_kmh <= 45 AND speed_kmh > maximum_speed_kph) AS speeding_steps,
    count(*) FILTER (speed_kmh > 45) AS implausible_steps,
    count(step_m) - count(speed_kmh) AS untimed_steps
FROM current_zones
LEFT JOIN zones_at_positions USING (zone_id)
LEFT JOIN ridden USING (lat, lon)
WHERE maximum_speed_kph IS NOT NULL
GROUP BY zone_id, zone_name, maximum_speed_kph
