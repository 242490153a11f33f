SELECT DISTINCT trip.vehicle_id, departed_at, pricing_plan_id
FROM fct_vehicle_trips AS trip
LEFT JOIN local_vehicle_reports AS report
    ON report.vehicle_id = trip.vehicle_id AND measured_at = departed_at
