SELECT tier_bounds.* EXCLUDE (filename, entry_pos)
FROM tier_bounds
JOIN latest_by_filename USING (plan_id, filename, entry_pos)
