WITH RECURSIVE dense AS (
    SELECT
        [floor(end_lat * 1000)::BIGINT, floor(end_lon * 1000)::BIGINT] AS cell,
        count(*) AS trips,
        sum(end_lat) AS lat_total,
        sum(end_lon) AS lon_total
    FROM snap_trip_endpoints
    JOIN fct_vehicle_trips USING (vehicle_id, departed_at)
    WHERE end_station_id IS NULL
    GROUP BY ALL
    HAVING trips >= 3
),
reachable AS (
    SELECT cell, cell AS reached FROM dense
    UNION
    SELECT reachable.cell, dense.cell
    FROM reachable
    JOIN dense ON abs(dense.cell[1] - reached[1]) <= 1 AND abs(dense.cell[2] - reached[2]) <= 1
)
SELECT
    lowest[1] AS cell_lat,
    lowest[2] AS cell_lon,
    count(*) AS cells,
    sum(trips)::BIGINT AS trips_ended,
    sum(lat_total) / sum(trips) AS latitude,
    sum(lon_total) / sum(trips) AS longitude
FROM dense
JOIN (SELECT cell, min(reached) AS lowest FROM reachable GROUP BY ALL) USING (cell)
GROUP BY ALL
