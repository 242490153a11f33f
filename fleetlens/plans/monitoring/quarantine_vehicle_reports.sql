SELECT
    timezone('UTC', fetched_at)::DATE AS fetch_date,
    CASE
        WHEN coalesce(bike_id, '') = '' THEN 'no_vehicle'
        WHEN coalesce(last_reported, 0) <= 0 THEN 'no_time'
        WHEN last_reported > epoch(fetched_at) THEN 'future_time'
        WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
        WHEN abs(lat) > 90 OR abs(lon) > 180 OR (lat = 0 AND lon = 0) THEN 'bad_position'
        WHEN current_fuel_percent < 0 OR current_fuel_percent > 1 THEN 'bad_battery'
        ELSE 'accepted'
    END AS verdict,
    count(*) AS reports,
    count(DISTINCT bike_id) AS vehicles
FROM vehicle_reports
GROUP BY ALL
