SELECT
    station_id,
    hour,
    count(*) AS reports,
    count(DISTINCT vehicle_id) AS vehicles,
    count(DISTINCT vehicle_id) FILTER (NOT (is_disabled OR is_reserved)) AS available_vehicles
FROM local_vehicle_reports
LEFT JOIN nearest_stations USING (lat, lon)
WHERE lat IS NOT NULL AND lon IS NOT NULL AND hour IS NOT NULL
GROUP BY ALL
