SELECT vehicle_id, departed_at, arrived_at, start_lat, start_lon, end_lat, end_lon, points
FROM movement_segments
