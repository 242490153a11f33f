"""Brute-force DuckDB reference queries that compute expected job output from the corpus tables."""

# All columns of ``jobs.suffix_array_dedup``. Each byte is encoded as two hexadecimal digits.
REPEATED_BYTES_SQL = """
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes
    FROM documents
), passages AS (
    SELECT *, string_agg(byte, '') OVER ahead AS passage
    FROM (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), starts AS (
    SELECT doc_id, place, byte,
        length(passage) = 100 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM passages
), covered AS (
    SELECT *,
        bool_or(repeats) OVER (in_order ROWS 49 PRECEDING) AS removed,
        bool_or(repeats) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_cut
    FROM starts
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(byte) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_cut IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# All columns of ``jobs.benchmark_decontamination``.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS text_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark
    )
), items AS (
    SELECT *, least(len(words), 10) AS size FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), sized AS (
    SELECT * FROM items
    UNION ALL
    SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) FROM texts WHERE item_id IS NULL
), places AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM sized
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS cut
    FROM places
    WINDOW ahead AS (
        PARTITION BY text_no, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    )
    QUALIFY count(*) OVER ahead = size
), hit_words AS (
    SELECT own.doc_id, item.item_id, unnest(range(own.place, own.place + own.size)) AS place
    FROM windows AS own JOIN windows AS item USING (cut)
    WHERE own.item_id IS NULL AND item.item_id IS NOT NULL
)
SELECT doc_id, n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE item_id IS NULL)
LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
"""

# The columns of ``jobs.quality_rules`` that do not depend on the line rules.
WORD_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
), windows AS (
    SELECT *, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS cut
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT * FROM windows QUALIFY count(cut) OVER (PARTITION BY doc_id, cut) > 1
), repeated AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(place, place + 3))))) AS n_repeated
    FROM repeats
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""

# The columns of ``jobs.secret_scan`` that come from the three base rules.
BASE_SECRETS_SQL = r"""
WITH rules AS (
    SELECT doc_id, coalesce(text, '') AS text,
        unnest([1, 2, 3]) AS rule,
        unnest(['assign', 'access', 'hex']) AS kind,
        unnest([12, 18, 16]) AS min_length,
        unnest([
            '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
            '(AKIA[A-Z0-9]+)',
            '([0-9a-f]+)'
        ]) AS pattern
    FROM documents
), matches AS (
    SELECT doc_id, rule, kind, min_length,
        generate_subscripts(found, 1) AS number,
        length(unnest(found)) AS whole,
        length(unnest(regexp_extract_all(text, pattern, 1))) AS secret,
        length(unnest(regexp_split_to_array(text, pattern))) AS gap
    FROM (SELECT *, regexp_extract_all(text, pattern) AS found FROM rules)
), findings AS (
    SELECT *, sum(gap + whole) OVER (PARTITION BY doc_id, rule ORDER BY number) AS stop
    FROM matches
    QUALIFY secret >= min_length
)
SELECT doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(
        string_agg(concat_ws(':', kind, stop - whole, stop), ',' ORDER BY stop - whole, rule), ''
    )) AS base_sha256
FROM documents LEFT JOIN findings USING (doc_id)
GROUP BY doc_id
"""
