SELECT zone_id, zone_name, count(departed_at) AS trips_ended, count(DISTINCT vehicle_id) AS vehicles
FROM current_zones
LEFT JOIN zones_at_positions USING (zone_id)
LEFT JOIN fct_vehicle_trips ON end_lat = lat AND end_lon = lon
WHERE NOT ride_allowed
GROUP BY ALL
