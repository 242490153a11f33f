WITH events AS (
    SELECT unnest([departed_at, arrived_at]) AS moment FROM fct_vehicle_trips
),
moments AS (
    SELECT moment FROM events
    UNION
    SELECT unnest(generate_series(date_trunc('hour', departed_at), arrived_at, INTERVAL 1 HOUR))
    FROM fct_vehicle_trips
),
counted AS (
    SELECT
        moment,
        count(departed_at) AS under_way,
        count(*) FILTER (departed_at = moment) AS leaving
    FROM moments
    LEFT JOIN fct_vehicle_trips ON departed_at <= moment AND moment < arrived_at
    GROUP BY moment
)
SELECT
    date_trunc('hour', moment) AS hour,
    sum(leaving)::BIGINT AS departures,
    max(under_way) AS peak_rides
FROM counted
GROUP BY ALL
