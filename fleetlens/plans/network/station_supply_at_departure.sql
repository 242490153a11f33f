SELECT DISTINCT ON (vehicle_id, departed_at)
    vehicle_id,
    departed_at,
    start_station_id,
    measured_at AS reported_at,
    num_bikes_available,
    num_bikes_available <= 1 AS was_scarce
FROM snap_trip_endpoints
LEFT JOIN local_station_reports
    ON station_id = start_station_id
    AND num_bikes_available IS NOT NULL
    AND measured_at BETWEEN departed_at - INTERVAL 1 HOUR AND departed_at
WHERE start_station_id IS NOT NULL
ORDER BY measured_at DESC, num_bikes_available
