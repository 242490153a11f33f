SELECT * EXCLUDE (grp, points, verdict) FROM movement_segments WHERE verdict = 'trip'
