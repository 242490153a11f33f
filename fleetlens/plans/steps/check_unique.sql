SELECT station_id, last_reported, count(*) AS n_records
FROM station_reports
WHERE station_id IS NOT NULL AND last_reported IS NOT NULL
GROUP BY ALL
HAVING n_records > 1
