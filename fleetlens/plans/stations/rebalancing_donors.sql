WITH stock AS (
    SELECT
        station_id,
        latitude AS lat,
        longitude AS lon,
        avg((num_bikes_available = 0)::INT) AS empty_share,
        avg(num_bikes_available) AS bikes
    FROM current_stations
    JOIN station_reports USING (station_id)
    WHERE num_bikes_available >= 0
    GROUP BY ALL
),
pairs AS (
    SELECT
        dry.station_id,
        donor.station_id AS donor_station_id,
        12742000 * asin(sqrt(
            sin(radians(donor.lat - dry.lat) / 2) ** 2
            + cos(radians(dry.lat)) * cos(radians(donor.lat))
            * sin(radians(donor.lon - dry.lon) / 2) ** 2
        )) AS dist_m,
        dry.empty_share,
        donor.bikes AS donor_avg_bikes
    FROM stock AS dry
    JOIN stock AS donor ON abs(donor.lat - dry.lat) < 0.1
    WHERE dry.empty_share >= 0.25 AND donor.empty_share < 0.25 AND donor.bikes >= 3
)
SELECT
    station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY dist_m, donor_station_id) AS nearness,
    * EXCLUDE (station_id)
FROM pairs
WHERE dist_m < 1500
QUALIFY nearness <= 3
