SELECT * FROM mart_station_utilization_hourly
