SELECT trip.*, start_station_id, end_station_id
FROM fct_vehicle_trips AS trip
JOIN snap_trip_endpoints USING (vehicle_id, departed_at)
WHERE kind = 'flow'
