SELECT station_name, mart.*
FROM mart_station_utilization_hourly AS mart
JOIN station_id_by_name USING (station_id)
