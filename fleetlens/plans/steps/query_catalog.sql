SELECT station_id, station_name, count(*) AS hours, count(*) FILTER (empty_share = 1) AS empty_hours
FROM current_stations
JOIN mart_station_utilization_hourly USING (station_id)
GROUP BY ALL
