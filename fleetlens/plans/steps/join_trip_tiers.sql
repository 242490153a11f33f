SELECT vehicle_id, departed_at, duration_min, tier.*
FROM fct_vehicle_trips
JOIN attach_departure_plan USING (vehicle_id, departed_at)
JOIN current_plan_tiers AS tier ON plan_id = pricing_plan_id
