SELECT DISTINCT ON (station_id)
    entry ->> 'station_id' AS station_id,
    entry ->> 'name' AS station_name,
    (entry ->> 'lat')::DOUBLE AS latitude,
    (entry ->> 'lon')::DOUBLE AS longitude,
    coalesce(list_sum((entry ->> '$.vehicle_capacity.*')::BIGINT[]), 0)::BIGINT AS capacity
FROM readable_entries
WHERE feed = 'station_information'
ORDER BY fetched_at DESC, fetch_id DESC, entry_pos DESC
