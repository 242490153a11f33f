SELECT
    fetch_id,
    entry_pos,
    entry ->> 'bike_id' AS vehicle_id,
    entry ->> 'vehicle_type_id' AS vehicle_type_id,
    entry ->> 'pricing_plan_id' AS pricing_plan_id,
    (entry ->> 'lat')::DOUBLE AS lat,
    (entry ->> 'lon')::DOUBLE AS lon,
    (entry ->> 'current_range_meters')::DOUBLE AS current_range_meters,
    (entry ->> 'current_fuel_percent')::DOUBLE AS current_fuel_percent,
    (entry ->> 'is_disabled')::BOOLEAN AS is_disabled,
    (entry ->> 'is_reserved')::BOOLEAN AS is_reserved,
    to_timestamp((entry ->> 'last_reported')::BIGINT) AS reported_at_utc,
    timezone('Europe/Warsaw', reported_at_utc) AS reported_at_local,
    reported_at_local::DATE AS dt
FROM readable_entries
WHERE feed = 'free_bike_status'
