SELECT *, count(*) AS n_records
FROM (
    SELECT 'vehicle_reports' AS table_name, bike_id AS entity_id, fetched_at FROM vehicle_reports
    UNION ALL SELECT 'station_reports', station_id, fetched_at FROM station_reports
    UNION ALL SELECT 'station_listings', station_id, fetched_at FROM station_listings
    UNION ALL SELECT 'plan_listings', plan_id, fetched_at FROM plan_listings
)
WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING n_records > 1
