SELECT
    station_id,
    to_timestamp(start_s) AS window_start,
    to_timestamp(start_s + 7200) AS window_end,
    count(*) AS reports
FROM (
    SELECT *, (floor(epoch(fetched_at) / 1800) - unnest(range(4))) * 1800 AS start_s
    FROM station_reports
    WHERE station_id IS NOT NULL AND is_renting AND num_bikes_available IS NOT NULL
)
GROUP BY station_id, start_s
HAVING count(DISTINCT fetched_at) >= 2 AND bool_and(num_bikes_available = 0)
