-- The latest version of each zone that has at least three usable corners.
SELECT
    zone_id,
    name AS zone_name,
    ride_allowed,
    maximum_speed_kph,
    [corner FOR corner IN boundary IF corner.lon + corner.lat IS NOT NULL] AS ring
FROM (
    SELECT DISTINCT ON (zone_id) * FROM zone_listings
    ORDER BY fetched_at DESC, filename DESC, entry_pos DESC
)
WHERE zone_id IS NOT NULL AND len(ring) >= 3
