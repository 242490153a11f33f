SELECT vehicle_id, start_lat, start_lon, end_lat, end_lon, distance_m FROM movement_segments
