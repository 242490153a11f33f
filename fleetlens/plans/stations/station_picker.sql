SELECT station_name, row_number() OVER (ORDER BY station_name) AS "position", station_id, stations
FROM station_id_by_name
