SELECT
    vehicle_id,
    departed_at,
    coalesce(min(unlock_price), 0) + sum(charge) AS fare_pln,
    count(DISTINCT pricing_plan_id) AS plans
FROM trip_fare_breakdown
GROUP BY ALL
