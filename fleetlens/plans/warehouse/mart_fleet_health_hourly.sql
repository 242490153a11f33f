SELECT
    hour,
    vehicle_type_id,
    count(*) AS observations,
    count(DISTINCT vehicle_id) AS distinct_vehicles,
    avg(current_fuel_percent) AS avg_battery_pct,
    min(current_fuel_percent) AS min_battery_pct,
    count(*) FILTER (current_fuel_percent < 0.2) / observations AS low_battery_share,
    avg(current_range_meters) AS avg_range_m,
    count(*) FILTER (is_disabled) / observations AS disabled_share,
    count(*) FILTER (is_reserved) / observations AS reserved_share
FROM local_vehicle_reports
GROUP BY hour, vehicle_type_id
