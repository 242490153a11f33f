SELECT date_trunc('hour', departed_at) AS hour, sum(fare_pln) AS estimated_revenue
FROM mart_trips_enriched
GROUP BY ALL
