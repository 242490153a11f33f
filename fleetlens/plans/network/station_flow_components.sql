WITH RECURSIVE links AS (
    SELECT here, there
    FROM (
        SELECT
            unnest([start_station_id, end_station_id]) AS here,
            unnest([end_station_id, start_station_id]) AS there
        FROM snap_trip_endpoints
        WHERE kind = 'flow'
    )
    GROUP BY here, there
    HAVING count(*) >= 2
),
reachable AS (
    SELECT station_id, station_id AS here FROM current_stations WHERE station_id IS NOT NULL
    UNION
    SELECT station_id, there FROM reachable JOIN links USING (here)
)
SELECT station_id, min(here) AS component_id, count(*) AS component_size
FROM reachable
GROUP BY ALL
