UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM vehicle_reports)
ON COLUMNS(*) INTO NAME column_name VALUE violations
