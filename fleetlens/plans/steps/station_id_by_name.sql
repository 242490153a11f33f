SELECT station_name, min(station_id) AS station_id, count(*) AS stations
FROM current_stations
WHERE station_name IS NOT NULL AND current_stations.station_id IS NOT NULL
GROUP BY ALL
