WITH horizons AS (
    SELECT vehicle_id, measured_at AS horizon
    FROM (SELECT DISTINCT vehicle_id, measured_at FROM local_vehicle_reports)
    WHERE measured_at IS NOT NULL
    QUALIFY coalesce(
        lead(measured_at) OVER (PARTITION BY vehicle_id ORDER BY measured_at)
            > measured_at + INTERVAL 1800 SECONDS,
        true
    )
),
arrivals AS (
    SELECT
        vehicle_id,
        arrived_at,
        battery_end,
        lead(departed_at) OVER (PARTITION BY vehicle_id ORDER BY departed_at) AS next_departure
    FROM fct_vehicle_trips
    JOIN trip_path_and_battery USING (vehicle_id, departed_at)
),
waits AS (
    SELECT
        if(battery_end IS NULL, 'unknown', if(battery_end < 0.2, 'low', 'charged')) AS battery,
        coalesce(next_departure <= horizon, false) AS was_ridden,
        epoch(least(next_departure, horizon) - arrived_at)::BIGINT // 60 AS wait_min
    FROM arrivals
    ASOF JOIN horizons ON arrivals.vehicle_id = horizons.vehicle_id AND arrived_at <= horizon
),
minutes AS (
    SELECT
        battery,
        wait_min,
        (sum(count(*)) OVER (PARTITION BY battery ORDER BY wait_min DESC))::BIGINT AS at_risk,
        count(*) FILTER (was_ridden) AS ridden,
        count(*) FILTER (NOT was_ridden) AS censored
    FROM waits
    GROUP BY battery, wait_min
)
SELECT
    *, product(1 - ridden / at_risk) OVER (PARTITION BY battery ORDER BY wait_min) AS still_waiting
FROM minutes
