SELECT * EXCLUDE (last_fetched_at) FROM incremental_station_utilization
