SELECT row_number() OVER (ORDER BY round(empty_share, 9) DESC, station_id) AS "position", *
FROM (
    SELECT station_id, avg(empty_share) AS empty_share
    FROM mart_station_utilization_hourly
    GROUP BY ALL
)
QUALIFY "position" <= 15
