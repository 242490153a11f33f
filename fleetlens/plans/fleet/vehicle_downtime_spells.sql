WITH moments AS (
    SELECT
        bike_id AS vehicle_id,
        last_reported AS at_s,
        count(*) FILTER (is_disabled) > 0 AS disabled,
        count(*) FILTER (current_fuel_percent < 0.2) > 0 AS low
    FROM vehicle_reports
    WHERE bike_id IS NOT NULL AND last_reported > 0
    GROUP BY ALL
)
SELECT
    vehicle_id,
    to_timestamp(min(at_s)) AS started_at,
    to_timestamp(max(at_s)) AS last_down_at,
    to_timestamp(last(next_s ORDER BY at_s)) AS restored_at,
    max(coalesce(next_s, at_s)) - min(at_s) AS duration_s,
    bool_or(disabled) AS was_disabled,
    bool_or(low) AS was_low_battery
FROM (
    SELECT
        *,
        lead(at_s) OVER over_time AS next_s,
        count(*) FILTER (NOT disabled AND NOT low) OVER over_time AS spell
    FROM moments
    WINDOW over_time AS (PARTITION BY vehicle_id ORDER BY at_s)
)
WHERE disabled OR low
GROUP BY vehicle_id, spell
