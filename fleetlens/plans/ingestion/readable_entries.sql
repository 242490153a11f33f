-- The entries of the four warehouse feeds as JSON, one row for each, from readable documents.
SELECT
    feed,
    fetch_id,
    fetched_at,
    generate_subscripts(entries, 1) - 1 AS entry_pos,
    unnest(entries) AS entry
FROM readable_documents
