SELECT DISTINCT
    listing.station_id,
    name AS station_name,
    lat AS latitude,
    lon AS longitude,
    coalesce(list_sum(map_values(vehicle_capacity)), 0)::BIGINT AS capacity
FROM station_listings AS listing
JOIN latest_by_snapshot_stamp USING (filename, entry_pos)
