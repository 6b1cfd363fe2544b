-- The groups of documents whose four-word shingles overlap by 85%, stated for DuckDB.
WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),

shingles AS (
    SELECT DISTINCT
        doc_id,
        concat_ws(
            ' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead, lead(word, 3) OVER ahead
        ) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts
    )
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 4 <= n
),

sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
),

links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),

reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id
    FROM reachable JOIN links ON links.doc_id = reachable.other_id
)

SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
    min(other_id) AS component_id
FROM reachable
GROUP BY doc_id
