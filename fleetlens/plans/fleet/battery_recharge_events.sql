WITH jumps AS (
    SELECT
        bike_id AS vehicle_id,
        to_timestamp(last_reported) AS recharged_at,
        to_timestamp(lag(last_reported) OVER over_time) AS previous_at,
        lag(max(current_fuel_percent)) OVER over_time AS battery_before,
        max(current_fuel_percent) AS battery_after
    FROM vehicle_reports
    WHERE bike_id IS NOT NULL AND last_reported > 0 AND current_fuel_percent BETWEEN 0 AND 1
    GROUP BY bike_id, last_reported
    WINDOW over_time AS (PARTITION BY bike_id ORDER BY last_reported)
)
SELECT
    *,
    (
        epoch(recharged_at)
        - lag(epoch(recharged_at)) OVER (PARTITION BY vehicle_id ORDER BY recharged_at)
    )::BIGINT AS since_last_recharge_s
FROM jumps
WHERE battery_after - battery_before > 1 / 3
