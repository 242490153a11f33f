SELECT latest.*, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM current_stations AS latest
JOIN station_listings AS listing ON listing.station_id IS NOT DISTINCT FROM latest.station_id
GROUP BY ALL
