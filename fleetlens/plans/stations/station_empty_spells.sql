SELECT
    station_id,
    to_timestamp(min(at_s)) AS started_at,
    to_timestamp(max(at_s)) AS last_empty_at,
    to_timestamp(last(next_s ORDER BY at_s)) AS refilled_at,
    count(*) AS readings,
    max(coalesce(next_s, at_s)) - min(at_s) AS duration_s
FROM (
    SELECT *, count(*) FILTER (bikes > 0) OVER (PARTITION BY station_id ORDER BY at_s) AS spell
    FROM station_readings
)
WHERE bikes = 0
GROUP BY station_id, spell
