WITH downloads AS (
    SELECT DISTINCT ON (station_id, fetched_at)
        station_id,
        fetched_at,
        {
            'station_name': name,
            'latitude': lat,
            'longitude': lon,
            'capacity': coalesce(list_sum(map_values(vehicle_capacity)), 0)::BIGINT
        } AS listed
    FROM station_listings
    WHERE station_id IS NOT NULL
    ORDER BY filename DESC, entry_pos DESC
),
changes AS (
    SELECT * FROM downloads
    QUALIFY listed IS DISTINCT FROM lag(listed) OVER (PARTITION BY station_id ORDER BY fetched_at)
)
SELECT
    station_id,
    listed.*,
    row_number() OVER over_time AS version_no,
    fetched_at AS valid_from,
    lead(fetched_at) OVER over_time AS valid_to
FROM changes
WINDOW over_time AS (PARTITION BY station_id ORDER BY fetched_at)
