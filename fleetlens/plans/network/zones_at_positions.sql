-- The zones that hold each position: a ray to the west crosses an odd number of their edges.
SELECT lat, lon, zone_id
FROM (SELECT zone_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM current_zones)
JOIN known_positions ON lat >= least(a.lat, b.lat) AND lat < greatest(a.lat, b.lat)
WHERE lon > a.lon + (b.lon - a.lon) * (lat - a.lat) / nullif(b.lat - a.lat, 0)
GROUP BY lat, lon, zone_id
HAVING count(*) % 2 = 1
