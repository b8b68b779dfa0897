WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
),
repeated_runs AS (
    SELECT doc_id, place FROM runs WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM repeated_runs)
    GROUP BY doc_id
),
counted AS (
    SELECT doc_id, body, len(words) AS n_words, coalesce(n, 0) AS n_repeat_words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS filled
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(filled) - len(list_distinct(filled)) AS n_dup_lines,
    n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM counted
