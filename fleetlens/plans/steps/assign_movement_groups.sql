SELECT * EXCLUDE (seq, prev_lat, prev_lon, step_m) FROM position_steps
