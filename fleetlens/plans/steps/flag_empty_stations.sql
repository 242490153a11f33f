SELECT station_id, hour, coalesce(avg_bikes_available = 0, false) AS is_empty
FROM latest_station_utilization
