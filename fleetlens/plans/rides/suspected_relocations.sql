WITH silences AS (
    SELECT
        vehicle_id,
        grp,
        epoch(measured_at - lag(measured_at) OVER (PARTITION BY vehicle_id, grp ORDER BY seq))
            AS silence_s
    FROM position_steps
    WHERE NOT (is_disabled OR is_reserved)
),
tested AS (
    SELECT
        trip.vehicle_id,
        trip.departed_at,
        trip.distance_m,
        speed_kmh,
        fare_pln,
        speed_kmh > 30 AS too_fast,
        EXISTS (
            FROM silences AS s
            WHERE s.vehicle_id IS NOT DISTINCT FROM trip.vehicle_id AND s.grp = trip.grp
                AND silence_s > 1800
        ) AS long_silence,
        EXISTS (
            FROM position_steps AS s
            WHERE s.vehicle_id IS NOT DISTINCT FROM trip.vehicle_id AND s.grp = trip.grp
                AND is_disabled AND measured_at > trip.departed_at AND measured_at < trip.arrived_at
        ) AS moved_disabled
    FROM movement_segments AS trip
    JOIN attach_fare AS priced
        ON priced.vehicle_id IS NOT DISTINCT FROM trip.vehicle_id
        AND priced.departed_at = trip.departed_at
    WHERE verdict = 'trip'
)
SELECT * FROM tested WHERE too_fast OR long_silence OR moved_disabled
