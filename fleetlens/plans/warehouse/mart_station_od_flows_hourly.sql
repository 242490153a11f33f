SELECT
    date_trunc('hour', departed_at) AS hour,
    start_station_id,
    end_station_id,
    count(*) AS trips_count,
    avg(distance_m) AS avg_distance_m
FROM snap_trip_endpoints
WHERE kind = 'flow'
GROUP BY ALL
