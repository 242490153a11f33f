SELECT
    latest.*,
    station_name,
    latitude,
    longitude,
    coalesce(avg_bikes_available = 0, false) AS is_empty
FROM latest_station_utilization AS latest
JOIN current_stations USING (station_id)
