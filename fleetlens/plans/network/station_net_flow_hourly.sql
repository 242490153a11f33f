SELECT
    station_id,
    hour,
    count(*) FILTER (NOT arriving) AS departures,
    count(*) FILTER (arriving) AS arrivals,
    arrivals - departures AS net_flow,
    (sum(net_flow) OVER (PARTITION BY station_id ORDER BY hour))::BIGINT AS running_net_flow
FROM (
    SELECT
        unnest([start_station_id, end_station_id]) AS station_id,
        date_trunc('hour', unnest([departed_at, arrived_at])) AS hour,
        unnest([false, true]) AS arriving
    FROM snap_trip_endpoints
)
WHERE station_id IS NOT NULL
GROUP BY station_id, hour
