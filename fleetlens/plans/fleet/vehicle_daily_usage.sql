SELECT
    vehicle_id,
    dt,
    count(departed_at) AS trips,
    coalesce(sum(duration_min), 0)::BIGINT AS ride_minutes,
    coalesce(sum(distance_m), 0) AS distance_m,
    coalesce(sum(fare_pln), 0) AS revenue_pln,
    max(epoch(departed_at - arrived_before))::BIGINT AS longest_wait_s
FROM (SELECT DISTINCT vehicle_id, dt FROM local_vehicle_reports)
LEFT JOIN (
    SELECT
        *,
        departed_at::DATE AS dt,
        lag(arrived_at) OVER (PARTITION BY vehicle_id ORDER BY departed_at) AS arrived_before
    FROM attach_fare
) USING (vehicle_id, dt)
WHERE vehicle_id IS NOT NULL AND dt IS NOT NULL
GROUP BY ALL
