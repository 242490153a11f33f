SELECT DISTINCT ON (bike_id)
    bike_id AS vehicle_id,
    to_timestamp(last_reported) AS reported_at_utc,
    fetched_at, lat, lon, current_fuel_percent, is_disabled, is_reserved
FROM vehicle_reports
WHERE bike_id IS NOT NULL AND last_reported <= epoch(fetched_at)
ORDER BY
    last_reported DESC, fetched_at DESC, lat DESC NULLS LAST, lon DESC NULLS LAST,
    current_fuel_percent DESC NULLS LAST, is_disabled DESC NULLS LAST, is_reserved DESC NULLS LAST
