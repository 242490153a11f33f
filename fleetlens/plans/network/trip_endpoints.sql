-- The start and the end of every ride.
SELECT
    vehicle_id,
    departed_at,
    unnest(['start', 'end']) AS endpoint,
    unnest([start_lat, end_lat]) AS lat,
    unnest([start_lon, end_lon]) AS lon
FROM fct_vehicle_trips
