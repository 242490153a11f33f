WITH hours AS (
    SELECT
        table_name,
        to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS fetch_hour,
        list_sort(list(floor(epoch(fetched_at))::BIGINT - last_reported), 'ASC', 'NULLS LAST')
            AS ages,
        count(last_reported) AS n
    FROM (
        SELECT 'vehicle_reports' AS table_name, fetched_at, last_reported FROM vehicle_reports
        UNION ALL SELECT 'station_reports', fetched_at, last_reported FROM station_reports
    )
    GROUP BY ALL
)
SELECT
    table_name,
    fetch_hour,
    len(ages) AS reports,
    len(ages) - n AS undated,
    len([age FOR age IN ages IF age < 0]) AS ahead,
    len([age FOR age IN ages IF age > 600]) AS stale,
    ages[(n + 1) // 2] AS median_age_s,
    ages[(95 * n + 99) // 100] AS p95_age_s
FROM hours
