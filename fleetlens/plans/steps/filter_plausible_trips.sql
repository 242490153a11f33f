SELECT
    vehicle_id, departed_at, points, duration_min, distance_m,
    0.06 * distance_m / duration_min AS speed_kmh
FROM movement_segments
WHERE verdict = 'trip'
