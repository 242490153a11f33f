SELECT
    station_id,
    dt,
    count(*) AS polls,
    capacity,
    avg(vehicles_parked / nullif(capacity, 0)) FILTER (capacity > 0) AS avg_occupancy,
    avg((vehicles_parked >= capacity)::INT) FILTER (capacity > 0) AS full_share,
    count(*) FILTER (num_bikes_available != vehicles_parked) AS mismatched_polls
FROM fct_station_snapshots
LEFT JOIN current_stations USING (station_id)
WHERE station_id IS NOT NULL AND dt IS NOT NULL
GROUP BY ALL
