SELECT
    plan_id,
    hour(departed_at) AS hour_of_day,
    count(*) AS rides,
    sum(fare_pln) AS revenue_pln,
    max(fare_pln) AS max_fare_pln
FROM fares_by_plan_version
JOIN latest_by_filename USING (plan_id, filename, entry_pos)
JOIN fct_vehicle_trips USING (duration_min)
GROUP BY ALL
