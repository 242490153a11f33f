SELECT vehicle_id, departed_at, endpoint, nearness, station_id, dist_m
FROM trip_endpoints
JOIN stations_near_positions USING (lat, lon)
