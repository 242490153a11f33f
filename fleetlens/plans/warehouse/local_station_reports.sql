-- The station reports with their local time, hour and date.
SELECT
    *,
    timezone('Europe/Warsaw', to_timestamp(last_reported)) AS measured_at,
    date_trunc('hour', measured_at) AS hour,
    measured_at::DATE AS dt
FROM station_reports
