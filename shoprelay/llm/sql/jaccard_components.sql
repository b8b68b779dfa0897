WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
runs AS (
    SELECT doc_id, place, n_words, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
            unnest(range(len(words))) AS place
        FROM texts
    )
),
held AS (SELECT DISTINCT doc_id, shingle FROM runs WHERE place <= greatest(n_words - 5, 0)),
sizes AS (SELECT doc_id, count(*) AS n FROM held GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY one, other
),
similar_pairs AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN similar_pairs USING (one)
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(one) AS component_id,
    count(*) AS component_size
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
