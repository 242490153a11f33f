SELECT * EXCLUDE (tier_no, tier_end) FROM current_plan_tiers
