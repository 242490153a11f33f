WITH readings AS (
    SELECT station_id, timezone('Europe/Warsaw', to_timestamp(at_s)) AS read_at, min(bikes) AS bikes
    FROM station_readings
    GROUP BY ALL
),
rides AS (
    SELECT station_id, bikes
    FROM snap_trip_endpoints
    ASOF JOIN readings ON start_station_id = station_id AND read_at <= departed_at
    WHERE departed_at < read_at + INTERVAL 1 HOUR
),
totals AS (
    SELECT
        station_id,
        sum(covered_s - empty_s)::BIGINT AS stocked_s,
        sum(empty_s)::BIGINT AS empty_s,
        (SELECT count(*) FROM rides WHERE station_id = hours.station_id AND bikes > 0)
            AS stocked_departures,
        (SELECT count(*) FROM rides WHERE station_id = hours.station_id AND bikes = 0)
            AS empty_departures
    FROM station_time_weighted_availability AS hours
    GROUP BY station_id
)
SELECT
    *,
    CASE WHEN stocked_s >= 6 * 3600
        THEN greatest(stocked_departures * empty_s / stocked_s - empty_departures, 0)
    END AS lost_rides
FROM totals
