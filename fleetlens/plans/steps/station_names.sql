SELECT station_name FROM station_id_by_name
