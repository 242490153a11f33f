SELECT
    station_id, measured_at, dt, is_installed, is_renting, is_returning, num_bikes_available,
    coalesce(list_sum([kind.count FOR kind IN vehicle_types_available]), 0)::BIGINT
        AS vehicles_parked
FROM local_station_reports
