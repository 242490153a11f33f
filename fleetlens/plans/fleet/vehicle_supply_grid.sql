SELECT
    hour,
    floor(lat * 200)::BIGINT AS cell_lat,
    floor(lon * 200)::BIGINT AS cell_lon,
    count(DISTINCT vehicle_id) AS vehicles,
    count(DISTINCT vehicle_id) FILTER (current_fuel_percent < 0.2) AS low_battery_vehicles
FROM local_vehicle_reports
WHERE vehicle_id IS NOT NULL AND hour IS NOT NULL AND NOT (is_disabled OR is_reserved)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat != 0 OR lon != 0)
GROUP BY ALL
