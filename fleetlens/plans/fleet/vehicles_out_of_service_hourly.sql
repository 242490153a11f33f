SELECT
    hour,
    count(DISTINCT vehicle_id) AS vehicles,
    count(DISTINCT vehicle_id) FILTER (is_disabled) AS disabled_vehicles,
    count(DISTINCT vehicle_id) FILTER (current_fuel_percent < 0.2) AS low_battery_vehicles,
    vehicles - count(DISTINCT vehicle_id) FILTER (
        (is_disabled OR current_fuel_percent < 0.2) IS NOT TRUE
    ) AS out_of_service_vehicles
FROM local_vehicle_reports
WHERE vehicle_id IS NOT NULL AND hour IS NOT NULL
GROUP BY hour
