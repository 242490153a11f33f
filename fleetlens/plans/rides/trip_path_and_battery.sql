WITH legs AS (
    SELECT
        vehicle_id, grp, lat, lon,
        lag(lat) OVER along AS from_lat,
        lag(lon) OVER along AS from_lon
    FROM position_steps
    WHERE NOT (is_disabled OR is_reserved) AND lat IS NOT NULL AND lon IS NOT NULL
    WINDOW along AS (PARTITION BY vehicle_id, grp ORDER BY seq)
),
paths AS (
    SELECT
        vehicle_id,
        grp,
        count(*) AS points,
        coalesce(sum(12742000 * asin(sqrt(
            sin(radians(lat - from_lat) / 2) ** 2
            + cos(radians(from_lat)) * cos(radians(lat)) * sin(radians(lon - from_lon) / 2) ** 2
        ))), 0) AS path_m
    FROM legs
    GROUP BY ALL
),
charges AS (
    SELECT vehicle_id, measured_at, max(current_fuel_percent) AS battery
    FROM local_vehicle_reports
    WHERE current_fuel_percent BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT
    trip.vehicle_id,
    departed_at,
    paths.points,
    path_m,
    path_m / distance_m AS detour_ratio,
    leaving.battery AS battery_start,
    arriving.battery AS battery_end,
    battery_start - battery_end AS battery_used
FROM movement_segments AS trip
LEFT JOIN paths ON paths.vehicle_id IS NOT DISTINCT FROM trip.vehicle_id AND paths.grp = trip.grp
LEFT JOIN charges AS leaving
    ON leaving.vehicle_id = trip.vehicle_id AND leaving.measured_at = departed_at
LEFT JOIN charges AS arriving
    ON arriving.vehicle_id = trip.vehicle_id AND arriving.measured_at = arrived_at
WHERE verdict = 'trip'
