-- The nearest station of every position that has one.
SELECT lat, lon, station_id FROM stations_near_positions WHERE nearness = 1
