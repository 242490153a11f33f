WITH downloads AS (
    SELECT
        *,
        (json_type(if(json_valid(payload), payload, '{}'), '$.data') = 'OBJECT') IS TRUE AS is_good
    FROM feed_payloads
)
SELECT
    area_id,
    feed,
    timezone('UTC', fetched_at)::DATE AS fetch_date,
    count(*) AS fetches,
    count(*) - count(payload) AS failed,
    count(payload) FILTER (NOT is_good) AS unreadable,
    count(*) FILTER (is_good) AS good,
    count(*) FILTER (is_good AND is_repeat) AS unchanged,
    max(gap_us) FILTER (is_good) / 1e6 AS longest_gap_s
FROM (
    SELECT
        *,
        payload = lag(payload) OVER in_turn AS is_repeat,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER in_turn AS gap_us
    FROM downloads
    WINDOW in_turn AS (PARTITION BY area_id, feed, is_good ORDER BY fetched_at, fetch_id)
)
GROUP BY ALL
