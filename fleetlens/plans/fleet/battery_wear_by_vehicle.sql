SELECT
    vehicle_id,
    vehicle_type_id,
    count(*) AS readings,
    sum(range_m) / sum(battery) AS full_range_m,
    max_range_meters AS rated_range_m,
    full_range_m / if(rated_range_m > 0, rated_range_m, NULL) AS health
FROM range_readings
LEFT JOIN (
    SELECT DISTINCT ON (vehicle_type_id) * FROM vehicle_type_listings
    ORDER BY fetched_at DESC, filename DESC, entry_pos DESC
) USING (vehicle_type_id)
WHERE vehicle_id IS NOT NULL AND battery >= 0.2
GROUP BY vehicle_id, vehicle_type_id, max_range_meters
