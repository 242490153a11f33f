WITH polls AS (
    SELECT fetched_at, row_number() OVER (ORDER BY fetched_at) AS poll, count(*) OVER () AS polls
    FROM (SELECT DISTINCT fetched_at FROM vehicle_reports)
),
sightings AS (
    SELECT
        bike_id,
        fetched_at,
        first({lat: lat, lon: lon} ORDER BY last_reported DESC NULLS LAST, lat DESC, lon DESC)
            FILTER (lat IS NOT NULL AND lon IS NOT NULL) AS place,
        max(current_fuel_percent) FILTER (current_fuel_percent BETWEEN 0 AND 1) AS battery
    FROM vehicle_reports
    WHERE bike_id IS NOT NULL
    GROUP BY bike_id, fetched_at
)
SELECT
    vehicle_id,
    last_seen_at,
    returned_at,
    missed_polls,
    CASE WHEN isfinite(here.lat + here.lon + there.lat + there.lon) THEN 12742000 * asin(sqrt(
        sin(radians(there.lat - here.lat) / 2) ** 2
        + cos(radians(here.lat)) * cos(radians(there.lat))
            * sin(radians(there.lon - here.lon) / 2) ** 2
    )) END AS moved_m,
    battery_change
FROM (
    SELECT
        bike_id AS vehicle_id,
        fetched_at AS last_seen_at,
        lead(fetched_at) OVER seen AS returned_at,
        coalesce(lead(poll) OVER seen - 1, polls) - poll AS missed_polls,
        place AS here,
        lead(place) OVER seen AS there,
        lead(battery) OVER seen - battery AS battery_change
    FROM sightings
    JOIN polls USING (fetched_at)
    WINDOW seen AS (PARTITION BY bike_id ORDER BY poll)
)
WHERE missed_polls > 0
