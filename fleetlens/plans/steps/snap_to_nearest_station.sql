SELECT * FROM trip_endpoints LEFT JOIN nearest_stations USING (lat, lon)
