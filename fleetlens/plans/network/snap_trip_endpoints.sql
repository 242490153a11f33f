SELECT
    vehicle_id,
    departed_at,
    arrived_at,
    distance_m,
    origin.station_id AS start_station_id,
    destination.station_id AS end_station_id,
    CASE
        WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'unsnapped'
        WHEN start_station_id = end_station_id THEN 'same_station'
        ELSE 'flow'
    END AS kind
FROM fct_vehicle_trips
LEFT JOIN nearest_stations AS origin ON origin.lat = start_lat AND origin.lon = start_lon
LEFT JOIN nearest_stations AS destination ON destination.lat = end_lat AND destination.lon = end_lon
WHERE vehicle_id IS NOT NULL
