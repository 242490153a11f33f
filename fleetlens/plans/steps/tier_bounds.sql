SELECT
    plan_id,
    filename,
    entry_pos,
    tier_no,
    price AS unlock_price,
    tiers[tier_no]['start'] AS tier_start,
    tiers[tier_no]['interval'] AS tier_interval,
    tiers[tier_no]['rate'] AS tier_rate,
    tiers[tier_no + 1]['start'] AS tier_end
FROM (
    SELECT *, generate_subscripts(tiers, 1) AS tier_no
    FROM (
        SELECT DISTINCT
            plan_id, filename, entry_pos, price,
            list_sort(per_min_pricing, 'ASC', 'NULLS LAST') AS tiers
        FROM plan_listings
        WHERE plan_id IS NOT NULL
    )
)
