SELECT
    vehicle_id,
    departed_at,
    plan_id AS pricing_plan_id,
    tier_no,
    duration_min,
    unlock_price,
    if(tier_start < duration_min, least(duration_min + 1, tier_end) - tier_start, 0)
        AS billed_minutes,
    (billed_minutes + greatest(tier_interval, 1) - 1) // greatest(tier_interval, 1)
        AS billed_intervals,
    billed_intervals * coalesce(tier_rate, 0) AS charge
FROM join_trip_tiers
