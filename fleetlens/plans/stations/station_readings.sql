-- The least plausible count per station and report time, and the time of the next reading.
SELECT
    station_id,
    last_reported AS at_s,
    min(num_bikes_available) AS bikes,
    lead(last_reported) OVER (PARTITION BY station_id ORDER BY last_reported) AS next_s
FROM station_reports
WHERE station_id IS NOT NULL AND last_reported > 0 AND num_bikes_available >= 0
GROUP BY station_id, last_reported
