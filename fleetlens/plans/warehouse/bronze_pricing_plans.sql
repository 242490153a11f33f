SELECT DISTINCT ON (plan_id)
    entry ->> 'plan_id' AS plan_id,
    entry ->> 'name' AS plan_name,
    entry ->> 'currency' AS currency,
    (entry ->> 'price')::DOUBLE AS unlock_price,
    json_array_length(entry ->> 'per_min_pricing')::BIGINT AS tier_count,
    entry ->> 'description' AS description
FROM readable_entries
WHERE feed = 'system_pricing_plans'
ORDER BY fetched_at DESC, fetch_id DESC, entry_pos DESC
