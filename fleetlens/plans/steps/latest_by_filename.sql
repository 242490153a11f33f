SELECT DISTINCT ON (plan_id) plan_id, filename, entry_pos
FROM plan_listings
ORDER BY filename DESC, entry_pos DESC
