SELECT
    feed,
    field_name,
    count(*) AS entries,
    count(json_extract_string(entry, '/' || field_name)) AS filled,
    max(feed_entries) - count(*) AS missing,
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at
FROM (
    SELECT *, unnest(json_keys(entry)) AS field_name
    FROM (SELECT *, count(*) OVER (PARTITION BY feed) AS feed_entries FROM readable_entries)
)
GROUP BY ALL
