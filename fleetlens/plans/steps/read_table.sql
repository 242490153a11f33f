SELECT * FROM mart_fleet_health_hourly
