-- The distinct plausible readings of charge and range.
SELECT DISTINCT
    bike_id AS vehicle_id,
    vehicle_type_id,
    last_reported,
    current_fuel_percent AS battery,
    current_range_meters AS range_m
FROM vehicle_reports
WHERE current_fuel_percent BETWEEN 0 AND 1 AND current_range_meters >= 0
