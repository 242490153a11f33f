WITH versions AS (
    SELECT DISTINCT ON (plan_id, published_at)
        plan_id, filename, entry_pos, fetched_at,
        timezone('Europe/Warsaw', fetched_at) AS published_at
    FROM plan_listings
    ORDER BY filename DESC, entry_pos DESC
),
planned AS (
    SELECT
        trip.*,
        (
            SELECT min(pricing_plan_id) FROM local_vehicle_reports AS report
            WHERE report.vehicle_id = trip.vehicle_id AND measured_at = departed_at
        ) AS pricing_plan_id
    FROM fct_vehicle_trips AS trip
)
SELECT
    vehicle_id,
    departed_at,
    pricing_plan_id,
    fetched_at AS plan_fetched_at,
    if(fetched_at IS NULL, NULL, coalesce(fare_pln, 0)) AS fare_pln
FROM planned
ASOF LEFT JOIN versions ON pricing_plan_id = plan_id AND departed_at >= published_at
LEFT JOIN fares_by_plan_version USING (plan_id, filename, entry_pos, duration_min)
