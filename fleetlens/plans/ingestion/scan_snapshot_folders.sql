SELECT
    area_id,
    feed,
    timezone('UTC', fetched_at)::DATE AS fetch_date,
    count(*) AS documents,
    sum(len(entries))::BIGINT AS entries
FROM readable_documents
GROUP BY ALL
