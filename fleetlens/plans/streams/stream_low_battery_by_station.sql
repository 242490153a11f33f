SELECT
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS fetch_hour,
    station_id,
    count(DISTINCT bike_id) AS vehicles,
    min(current_fuel_percent) AS min_battery_pct
FROM vehicle_reports
LEFT JOIN nearest_stations USING (lat, lon)
WHERE bike_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND current_fuel_percent < 0.2
GROUP BY ALL
