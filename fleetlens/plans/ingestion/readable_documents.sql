-- The documents that are valid JSON and hold their feed's array.
SELECT * EXCLUDE (listed), json_extract(listed, '$[*]') AS entries
FROM (
    SELECT
        area_id,
        feed,
        fetch_id,
        fetched_at,
        json_extract(if(json_valid(payload), payload, '{}'), '$.data.' || array_name) AS listed
    FROM feed_payloads
    JOIN (
        VALUES
            ('free_bike_status', 'bikes'),
            ('station_status', 'stations'),
            ('station_information', 'stations'),
            ('system_pricing_plans', 'plans')
    ) AS feeds (feed, array_name) USING (feed)
)
WHERE json_type(listed) = 'ARRAY'
