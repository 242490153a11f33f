WITH pairs AS (
    SELECT start_station_id, end_station_id, count(*) AS n, avg(distance_m) AS avg_distance_m
    FROM snap_trip_endpoints
    WHERE kind = 'flow'
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY forth.n DESC, forth.start_station_id, forth.end_station_id)
        AS "position",
    forth.start_station_id,
    forth.end_station_id,
    origin.station_name AS start_station_name,
    destination.station_name AS end_station_name,
    forth.n AS trips_count,
    coalesce(back.n, 0) AS reverse_trips,
    forth.avg_distance_m
FROM pairs AS forth
LEFT JOIN pairs AS back
    ON back.start_station_id = forth.end_station_id AND back.end_station_id = forth.start_station_id
JOIN current_stations AS origin ON origin.station_id = forth.start_station_id
JOIN current_stations AS destination ON destination.station_id = forth.end_station_id
QUALIFY "position" <= 15
