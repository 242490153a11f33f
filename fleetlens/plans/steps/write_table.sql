SELECT dt, count(*) AS row_count FROM fct_station_snapshots GROUP BY ALL
