SELECT hour(departed_at) AS hour_of_day, count(*) AS rides, sum(fare_pln) AS revenue_pln
FROM mart_trips_enriched
GROUP BY ALL
