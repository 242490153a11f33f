SELECT * FROM fct_vehicle_trips
