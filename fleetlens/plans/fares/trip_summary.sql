SELECT
    avg(duration_min) AS avg_duration_min,
    avg(distance_m) AS avg_distance_m,
    avg(fare_pln) AS avg_fare_pln,
    count(*) AS trip_segments
FROM mart_trips_enriched
