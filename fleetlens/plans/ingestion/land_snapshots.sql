SELECT
    fetch_id,
    area_id,
    feed,
    timezone('UTC', fetched_at)::DATE AS fetch_date,
    concat_ws(
        '/',
        area_id,
        if(feed IN ('station_status', 'free_bike_status'), feed, 'static'),
        fetch_date,
        feed || strftime(timezone('UTC', fetched_at), '_%Y%m%dT%H%M%S.json')
    ) AS filename,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_sha256
FROM feed_payloads
WHERE payload IS NOT NULL AND feed IN (
    'station_status', 'free_bike_status', 'station_information', 'vehicle_types',
    'system_pricing_plans', 'geofencing_zones'
)
