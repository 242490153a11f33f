SELECT
    vehicle_id, measured_at, lat, lon, is_disabled, is_reserved,
    count(*) AS copies,
    min(fetched_at) AS first_fetched_at
FROM local_vehicle_reports
GROUP BY ALL
