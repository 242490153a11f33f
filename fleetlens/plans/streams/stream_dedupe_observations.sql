SELECT DISTINCT
    bike_id AS vehicle_id,
    to_timestamp(last_reported) AS reported_at_utc,
    lat, lon, is_disabled, is_reserved
FROM vehicle_reports
WHERE bike_id IS NOT NULL AND abs(epoch(fetched_at) - last_reported) <= 3600
