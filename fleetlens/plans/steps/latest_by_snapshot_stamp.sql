SELECT DISTINCT ON (station_id) station_id, filename, entry_pos
FROM station_listings
ORDER BY regexp_extract(filename, '[0-9]{8}T[0-9]{6}') DESC, filename DESC, entry_pos DESC
