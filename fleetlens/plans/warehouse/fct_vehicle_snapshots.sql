SELECT
    vehicle_id, vehicle_type_id, pricing_plan_id, measured_at, dt, lat, lon,
    current_range_meters, current_fuel_percent, is_disabled, is_reserved
FROM local_vehicle_reports
