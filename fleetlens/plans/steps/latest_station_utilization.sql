SELECT DISTINCT ON (station_id) *
FROM mart_station_utilization_hourly
ORDER BY hour DESC NULLS LAST
