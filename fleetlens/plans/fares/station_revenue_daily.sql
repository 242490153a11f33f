SELECT
    ['station_day', 'station', 'day', 'total'][grouping(station_id, dt) + 1] AS level,
    station_id,
    dt,
    count(*) AS rides,
    sum(fare_pln) AS revenue_pln
FROM (
    SELECT start_station_id AS station_id, departed_at::DATE AS dt, fare_pln
    FROM attach_fare
    LEFT JOIN snap_trip_endpoints USING (vehicle_id, departed_at)
)
GROUP BY CUBE (station_id, dt)
HAVING rides > 0
