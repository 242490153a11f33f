-- Every position that a vehicle reports or that a ride starts or ends at.
SELECT lat, lon FROM vehicle_reports UNION SELECT lat, lon FROM trip_endpoints
