SELECT * FROM dedupe_observations WHERE NOT (is_disabled OR is_reserved)
