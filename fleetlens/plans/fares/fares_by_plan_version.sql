-- What a ride of each duration that occurs would cost under each listed version of each plan.
SELECT
    plan_id,
    filename,
    entry_pos,
    duration_min,
    coalesce(min(unlock_price), 0) + coalesce(
        sum(
            tier_rate
            * ceil((least(duration_min + 1, tier_end) - tier_start) / greatest(tier_interval, 1))
        ) FILTER (tier_start < duration_min),
        0
    ) AS fare_pln
FROM (
    SELECT *, unnest((SELECT list(DISTINCT duration_min) FROM fct_vehicle_trips)) AS duration_min
    FROM tier_bounds
)
GROUP BY ALL
