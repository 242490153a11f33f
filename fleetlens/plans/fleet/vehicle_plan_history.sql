WITH offers AS (
    SELECT DISTINCT vehicle_id, measured_at, pricing_plan_id
    FROM local_vehicle_reports
    WHERE vehicle_id IS NOT NULL AND measured_at IS NOT NULL AND pricing_plan_id IS NOT NULL
)
SELECT
    vehicle_id,
    pricing_plan_id,
    min(measured_at) AS first_at,
    max(measured_at) AS last_at,
    count(*) AS moments,
    count(*) FILTER (plans > 1) AS contested_moments
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY vehicle_id, measured_at) AS plans,
        dense_rank() OVER (PARTITION BY vehicle_id ORDER BY measured_at)
        - row_number() OVER (PARTITION BY vehicle_id, pricing_plan_id ORDER BY measured_at)
            AS moments_missed
    FROM offers
)
GROUP BY vehicle_id, pricing_plan_id, moments_missed
