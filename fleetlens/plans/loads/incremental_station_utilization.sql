SELECT
    station_id,
    hour,
    count(*) AS polls,
    avg(num_bikes_available) AS avg_bikes_available,
    min(num_bikes_available) AS min_bikes_available,
    max(num_bikes_available) AS max_bikes_available,
    count(*) FILTER (num_bikes_available = 0) / polls AS empty_share,
    count(*) FILTER (is_renting) / polls AS renting_share,
    max(fetched_at) AS last_fetched_at
FROM local_station_reports
GROUP BY station_id, hour
