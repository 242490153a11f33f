SELECT
    *,
    count(*) FILTER (prev_lat IS NULL OR step_m <= 15)
        OVER (PARTITION BY vehicle_id ORDER BY seq) AS grp
FROM (
    SELECT
        here.*,
        prior.lat AS prev_lat,
        prior.lon AS prev_lon,
        12742000 * asin(sqrt(
            sin(radians(here.lat - prior.lat) / 2) ** 2
            + cos(radians(prior.lat)) * cos(radians(here.lat))
            * sin(radians(here.lon - prior.lon) / 2) ** 2
        )) AS step_m
    FROM numbered_observations AS here
    LEFT JOIN numbered_observations AS prior
        ON here.vehicle_id IS NOT DISTINCT FROM prior.vehicle_id AND here.seq = prior.seq + 1
)
