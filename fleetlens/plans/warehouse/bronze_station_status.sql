SELECT * EXCLUDE (fetch_id, entry_pos) FROM stream_station_snapshots
