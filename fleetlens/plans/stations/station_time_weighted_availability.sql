SELECT
    station_id,
    to_timestamp(hour_s) AS hour_utc,
    sum(held_s)::BIGINT AS covered_s,
    sum(if(bikes = 0, held_s, 0))::BIGINT AS empty_s,
    sum(bikes * held_s) / sum(held_s) AS avg_bikes_available
FROM (
    SELECT *, least(next_s, at_s + 3600, hour_s + 3600) - greatest(at_s, hour_s) AS held_s
    FROM (SELECT *, (at_s // 3600 + unnest([0, 1])) * 3600 AS hour_s FROM station_readings)
)
WHERE held_s > 0
GROUP BY ALL
