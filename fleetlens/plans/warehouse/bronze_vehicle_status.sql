SELECT * EXCLUDE (fetch_id, entry_pos) FROM stream_vehicle_snapshots
