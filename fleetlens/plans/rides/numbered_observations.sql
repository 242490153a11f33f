-- Each vehicle's dated observations, numbered in order.
SELECT
    * EXCLUDE (copies, first_fetched_at),
    row_number() OVER (
        PARTITION BY vehicle_id ORDER BY measured_at, lat, lon, is_disabled, is_reserved
    ) AS seq
FROM dedupe_observations
WHERE measured_at IS NOT NULL
