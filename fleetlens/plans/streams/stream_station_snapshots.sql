SELECT
    fetch_id,
    entry_pos,
    entry ->> 'station_id' AS station_id,
    (entry ->> 'is_installed')::BOOLEAN AS is_installed,
    (entry ->> 'is_renting')::BOOLEAN AS is_renting,
    (entry ->> 'is_returning')::BOOLEAN AS is_returning,
    (entry ->> 'num_bikes_available')::BIGINT AS num_bikes_available,
    CASE WHEN json_type(entry, '$.vehicle_types_available') = 'ARRAY' THEN coalesce(
        array_to_string(
            [
                concat(pair ->> 'vehicle_type_id', ':', pair ->> 'count')
                FOR pair IN json_extract(entry, '$.vehicle_types_available[*]')
            ],
            ','
        ),
        ''
    ) END AS type_counts,
    to_timestamp((entry ->> 'last_reported')::BIGINT) AS reported_at_utc,
    timezone('Europe/Warsaw', reported_at_utc) AS reported_at_local,
    reported_at_local::DATE AS dt
FROM readable_entries
WHERE feed = 'station_status'
