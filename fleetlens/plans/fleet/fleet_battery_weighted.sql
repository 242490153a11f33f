SELECT
    hour,
    weighted_avg(coalesce(avg_battery_pct, 0), observations) AS fleet_avg_battery,
    weighted_avg(low_battery_share, observations) AS low_battery_share
FROM mart_fleet_health_hourly
GROUP BY hour
