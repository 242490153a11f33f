SELECT
    vehicle_type_id,
    count(*) AS readings,
    max(slope) AS slope_m,
    max(intercept + 0.2 * slope) AS range_at_low_m,
    max(intercept + slope) AS range_at_full_m,
    sqrt(avg((range_m - intercept - slope * battery) ** 2)) AS rmse_m
FROM (
    SELECT
        *,
        regr_slope(range_m, battery) OVER (PARTITION BY vehicle_type_id) AS slope,
        regr_intercept(range_m, battery) OVER (PARTITION BY vehicle_type_id) AS intercept
    FROM range_readings
)
GROUP BY vehicle_type_id
HAVING count(DISTINCT battery) >= 3
