SELECT
    trip.*,
    0.06 * distance_m / duration_min AS speed_kmh,
    coalesce(fare_pln, 0) AS fare_pln,
    coalesce(reported.plans, 1) AS plans
FROM fct_vehicle_trips AS trip
LEFT JOIN tiered_fare USING (vehicle_id, departed_at)
LEFT JOIN (
    SELECT vehicle_id, departed_at, count(*) AS plans FROM attach_departure_plan GROUP BY ALL
) AS reported USING (vehicle_id, departed_at)
